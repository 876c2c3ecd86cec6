"""Alignment of two tokenizers on the same texts.

Both tokenizers cut a text into byte ranges. Wherever a token of each ends at the same byte, the text falls into
groups: the shortest runs of tokens on both sides that cover the same bytes. The last tokens of a group are linked.
How often two ids are linked in the whole corpus tells which tokens correspond.

1. Every text is tokenised in full by both tokenizers. Tokens whose last byte is the same are linked and close a group.
2. Links are counted over the corpus, and the counts are brought back to every document.

The counts of step 2 fit into memory whatever the corpus: linked tokens end alike, so one of them is an ending of
the other, and there are no more such pairs than the tokens of both vocabularies have bytes in all.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.llm.tokens import byte_symbols, text_encoder

PART = 1 << 20  # characters tokenised at a time
_CUT = re.compile(r"(?<=\S) (?=\S)")
_ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "links array<bigint>")
_RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
           "groups_sha256 string")


@lru_cache(maxsize=2)
def byte_vocabulary(content: str) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer file."""
    spec, symbols = json.loads(content), byte_symbols()
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    found = {i: special.get(i) or bytes(symbols[c] for c in token) for token, i in spec["model"]["vocab"].items()} | special
    return [found.get(i, b"") for i in range(max(found) + 1)]


def piece_vocabulary(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a piece model; the mark for a space is a space."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters; the next part starts with a single space between two words."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a piece model (B) on one text after another."""

    def __init__(self, content_a: str, content_b: bytes):
        self.encode_a, self.bytes_a = text_encoder(content_a, special_tokens=False), byte_vocabulary(content_a)
        self.model_b = sentencepiece.SentencePieceProcessor(model_proto=content_b)
        self.bytes_b = piece_vocabulary(self.model_b)
        self.sizes = [np.array([len(x) for x in v], np.int64) for v in (self.bytes_a, self.bytes_b)]
        # Every id as it is written inside a group and at the end of its side of the group.
        self.written = [f"{i}{mark}".encode() for sizes, end in zip(self.sizes, "|;") for i in range(len(sizes)) for mark in ("," + end)]

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """Tokens of A and of B, groups, the digest of the written groups, and the links of ``text``."""
        counts, digest, links = np.zeros(2, np.int64), hashlib.sha256(), []
        for part in parts(" " + text if text else ""):
            data, a, b = part.encode(), self.encode_a(part), self.model_b.EncodeAsIds(part[1:])  # B puts a space before the rest
            a_ends = np.cumsum(self.sizes[0][a])
            # Byte-level tokens can only leave bytes out; pieces may also stand for other bytes.
            if a_ends[-1:].sum() != len(data) or b"".join(map(self.bytes_b.__getitem__, b)) != data:
                return 0, 0, 0, "", np.zeros(0, np.int64)
            a, b = a.astype(np.int64), np.array(b, np.int64)
            b_ends = np.cumsum(self.sizes[1][b])
            a_last, b_last = _among(a_ends, b_ends), _among(b_ends, a_ends)
            digest.update(b";" * bool(links) + self.write(a, b, a_last, b_last))
            links.append(a[a_last] * len(self.bytes_b) + b[b_last])
            counts += len(a), len(b)
        found = np.concatenate([np.zeros(0, np.int64), *links])
        return *counts.tolist(), len(found), digest.hexdigest() if links else "", found

    def write(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> bytes:
        """The groups as ``a1,a2|b1;a3|b2,b3``; ``a_last`` and ``b_last`` mark the last token of each group."""
        a_closed, b_closed = (np.append(0, np.flatnonzero(last) + 1) for last in (a_last, b_last))
        order = np.empty(len(a) + len(b), np.int64)
        # Before a token of A stand the B tokens of earlier groups; before one of B also the A tokens of its own.
        order[np.arange(len(a)) + b_closed[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        order[np.arange(len(b)) + a_closed[np.cumsum(b_last) - b_last + 1]] = 2 * (len(self.bytes_a) + b) + b_last
        return b"".join(map(self.written.__getitem__, order.tolist()))[:-1]


def _among(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of ``ends`` also occur in ``others``; both are sorted and have the same maximum."""
    marks = np.zeros(others[-1] + 1, bool)
    marks[others] = True
    return marks[ends]


@lru_cache(maxsize=1)
def _aligner(content_a: str, content_b: bytes) -> Aligner:
    return Aligner(content_a, content_b)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *values]))


def align_documents(docs: DataFrame, content_a: str, content_b: bytes, id_col: str = "doc_id", text_col: str = "text",
                    lot: int = 256) -> DataFrame:
    """Tokens, groups and links of every row of ``docs``, and how well its links agree with the corpus.

    ``content_a`` is a byte-level tokenizer file, ``content_b`` a piece model. ``n_best`` counts the links whose
    pair of ids is the most frequent one of its B id in the corpus, ties included; ``count_sum`` adds up the
    corpus-wide counts of all links. ``groups_sha256`` is the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    Special tokens in a text are ordinary text. Null and empty texts, and texts that a tokenizer does not
    give back byte by byte, have no tokens: all numbers are 0 and the digest is empty. Repeated rows count each
    time, extra columns are ignored, and an empty table gives no rows.
    """
    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(content_a, content_b).align
        for batch in batches:
            for start in range(0, batch.num_rows, lot):
                part = batch.slice(start, lot)
                n_a, n_b, groups, digests, links = zip(*[align(text.as_py()) for text in part.column(1)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(x, pa.int64()) for x in (n_a, n_b, groups, [len(x) for x in links])],
                     pa.array(digests), _lists(links)], _names(_ALIGNED))

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(rows.mapInArrow(aligned, _ALIGNED), "aligned-tokens")
    counts = found.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n")).toArrow()
    links, n = (counts.column(name).to_numpy() for name in ("link", "n"))
    order = np.argsort(links)
    links, n = links[order], n[order]
    # Whether a pair is the most frequent one of its B id.
    b = links % sentencepiece.SentencePieceProcessor(model_proto=content_b).get_piece_size()
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, n)
    best = (n == most[b]).astype(np.int64)

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(6)
            at = np.searchsorted(links, column.flatten().to_numpy())
            ends = np.cumsum(column.value_lengths().to_numpy())
            sums = [np.diff(np.concatenate(([0], np.cumsum(values[at])))[ends], prepend=0) for values in (best, n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, sums), batch.column(5)], _names(_RESULT))

    return found.mapInArrow(judged, _RESULT).withColumnRenamed("doc_id", id_col)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]
