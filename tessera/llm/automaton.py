"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton starts with one state that any symbol may follow. Merges are built in one after another: the
gadget for ``u v -> uv`` splits off the state after ``u`` and takes the arc ``v`` away from it, and gives
``uv`` the arcs that ``v`` has at that moment. A path is possible in the end only if it is the encoding of
the text it spells. Copying states in full would take billions of arcs; a state is kept as its token and
the time of each change, and the arcs in use are laid down in a table on first need.

Words are encoded from left to right; only one path spells a word, and so does one path each of its starts.
Decoding writes the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tokens import byte_symbols

_NEVER = 1 << 60
_CACHE = 300_000
# Control characters that end a word for Python but are symbols of their own here.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


class Automaton:
    """Encoder and decoder of a tokenizer file with word-end marks, lower-cased and split into words first."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        mark, vocabulary = model["end_of_word_suffix"], model["vocab"]
        self.labels = [""] * (max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])]) + 1)
        for token, i in vocabulary.items():
            self.labels[i] = token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.labels[i] = token
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        patterns = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pieces = regex.compile(patterns[0])
        self.library = Tokenizer.from_str(content)
        self.breaks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        self.left, self.right, self.made = {}, {}, {}
        self.removed: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        inner, final = {}, {}
        for symbol in self.symbols.values():
            inner[symbol], final[symbol] = vocabulary[symbol], vocabulary[symbol + mark]
        for time, pair in enumerate(model["merges"]):
            first, second = pair.split(" ") if isinstance(pair, str) else pair
            u, v, token = vocabulary[first], vocabulary[second], vocabulary[first + second]
            reachable = self._follows(u, v)
            self.left[token], self.right[token], self.made[token] = u, v, time
            self.removed[u, v] = time
            if reachable:
                ends = second.endswith(mark)
                (final if ends else inner)[(first + second).removesuffix(mark) if ends else first + second] = token
        self.inner, self.final = inner, final
        self.reach: dict[str, int] = {}  # length of the longest arc by its first two symbols
        for symbols in inner:
            self.reach[symbols[:2]] = max(self.reach.get(symbols[:2], 1), len(symbols))
        self.words: dict[str, bytes] = {}

    def _follows(self, a: int, b: int) -> bool:
        """Whether the state after token ``a`` has the arc ``b``: no merge took apart any border between them."""
        until_a = _NEVER
        while a is not None:
            part, until_b = b, _NEVER
            while part is not None:
                time = self.removed.get((a, part), _NEVER)
                if time < until_a and time <= until_b and time < _NEVER:
                    return False
                until_b, part = self.made.get(part, _NEVER), self.left.get(part)
            until_a, a = self.made.get(a, _NEVER), self.right.get(a)
        return True

    def _arc(self, a: int, b: int) -> bool:
        known = self.arcs.get((a, b))
        if known is None:
            if len(self.arcs) >= 4 * _CACHE:
                self.arcs.clear()
            known = self.arcs[a, b] = self._follows(a, b)
        return known

    def _split(self, run: str) -> list[str]:
        """Words of ``run``, written in the symbols that stand for bytes."""
        if not run.isascii() and not run.isprintable():
            # Unicode versions differ on characters assigned lately; the library's own rules decide.
            run = self.library.normalizer.normalize_str(run)
            return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(run)]
        pieces = self.pieces.findall(run)
        if run.isascii() and run.isprintable():  # these characters stand for themselves
            return pieces
        return ["".join(map(self.symbols.__getitem__, piece.encode())) for piece in pieces]

    def _word(self, word: str) -> list[int]:
        """Ids of a word: follow the longest arcs, and step back where none goes on.

        Only one path leads to each place in the word, so no place is visited twice.
        """
        inner, arcs, size = self.inner, self.arcs, len(word)
        path, starts, before, at, end = [], [], -1, 0, -1
        while True:
            if end < 0:
                token = self.final.get(word[at:])
                if token is not None and (before < 0 or self._arc(before, token)):
                    path.append(token)
                    return path
                end = min(size - 1, at + self.reach.get(word[at:at + 2], 1))
            while end > at:
                token = inner.get(word[at:end])
                if token is not None and (before < 0 or arcs.get((before, token)) or self._arc(before, token)):
                    break
                end -= 1
            if end > at:
                path.append(token)
                starts.append(at)
                before, at, end = token, end, -1
            else:
                end, at = at - 1, starts.pop()
                path.pop()
                before = path[-1] if path else -1

    def _run(self, run: str) -> bytes:
        """Ids of a run of characters without white space, as little-endian 32-bit integers."""
        ids = [i for word in self._split(run) for i in self._word(word)]
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(run) <= 64:
            if len(self.words) >= _CACHE:
                self.words.clear()
            self.words[run] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; names of special tokens in it count as these tokens."""
        found = []
        for part in self.breaks.split(text) if self.breaks else [text]:
            if part in self.special:
                found.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            # Sigma is lower-cased without regard to its place in the word.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            runs = regex.split(r"[^\S\x1c-\x1f]+", part) if _SEPARATORS.search(part) else part.split()
            known = self.words
            for run in runs:
                ids = known.get(run)
                found.append(self._run(run) if ids is None else ids)
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def automaton(content: str) -> Automaton:
    return Automaton(content)


def encode_documents(docs: DataFrame, tokenizer: str, with_ids: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)`` and, on request, ``ids`` for every row of ``docs``.

    ``tokenizer`` is the content of the tokenizer file. A null text is an empty one and has no tokens.
    Repeated rows and rows without an id are encoded like others; extra columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string()), ("ids", pa.list_(pa.int32()))][:4 + with_ids])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = machine.encode(text.as_py() or "")
                    row = (doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                           hashlib.sha256(machine.decode(ids).encode()).hexdigest())
                    rows.append((*row, ids.astype(np.int32)) if with_ids else row)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    columns = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if with_ids else "")
    return texts.mapInArrow(run, columns).withColumnRenamed("doc_id", id_col)
