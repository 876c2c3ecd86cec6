"""Token ids of a byte-level vocabulary, as the ``tokenizers`` library gives them, at several times its speed."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level vocabularies of this kind.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Content of tokenizer file ``name``; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_pieces(name: str, folder: str | None = None) -> bytes:
    """Content of the binary piece model ``name``; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def text_encoder(content: str, special_tokens: bool = True) -> Callable[[str], np.ndarray]:
    """A function from text to its ids (uint32) for the tokenizer file ``content``.

    Without ``special_tokens`` their strings in a text are ordinary text.

    The ids of a byte-level vocabulary follow its merge order, so they serve as ranks for the faster
    encoder. Texts that its pattern engine gives up on go through the original one.
    """
    spec = json.loads(content)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    exact = Tokenizer.from_str(content)
    exact.encode_special_tokens = not special_tokens
    names = set(special) if special_tokens else set()

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special=names, disallowed_special=())
        except ValueError:
            return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode
