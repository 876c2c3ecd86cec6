"""Harmonic packing of token sequences, without padding.

A document of n tokens belongs to class k = capacity // n: k documents of its class fit a sequence, whatever
their exact lengths. Every task gathers the documents of each class and fills sequences with k of them at a
time. The room that is left in such a sequence takes the head of the task's next document, so about one
document a sequence is cut and all others that fit a sequence stay whole. Tasks share nothing: what a task's
classes still hold at its end makes its last sequences, of which the final ones have a power of two as length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import text_encoder

_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
_TASK_BITS = 33  # sequences of one task are numbered in the low bits
_FLUSH_ROWS, _FLUSH_TOKENS = 20_000, 4_000_000


class Piece(NamedTuple):
    """Consecutive tokens of one document; ``start`` tokens come before them."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece | None]:
        """The first ``length`` tokens, and what is left of the piece, if anything."""
        if len(self.ids) <= length:
            return self, None
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


def _size(pieces: list[Piece]) -> int:
    return sum(len(p.ids) for p in pieces)


def fill_sequences(documents: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of exactly ``capacity`` tokens, then at most one more for each smaller power of two."""
    classes: dict[int, list[Piece]] = defaultdict(list)
    roomy: list[Piece] = []  # the sequence that has all documents of its class and still room
    for document in documents:
        rest: Piece | None = document
        if roomy:
            head, rest = document.cut(capacity - _size(roomy))
            roomy.append(head)
            if _size(roomy) == capacity:
                yield roomy
                roomy = []
        while rest and len(rest.ids) >= capacity:
            head, rest = rest.cut(capacity)
            yield [head]
        if rest:
            if rest.start:
                rest = rest._replace(ids=rest.ids.copy())  # lets go of the long document it ends
            share = capacity // len(rest.ids)
            classes[share].append(rest)
            if len(classes[share]) == share:
                roomy = classes.pop(share)
                if _size(roomy) == capacity:
                    yield roomy
                    roomy = []
    left = roomy + [piece for share in sorted(classes) for piece in classes[share]]
    yield from _fill_exactly(left, capacity)


def _fill_exactly(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """The pieces in their order, cut wherever a sequence is full; the last sequences are powers of two long."""
    total = _size(pieces)
    powers = [1 << bit for bit in reversed(range(capacity.bit_length())) if (total % capacity) >> bit & 1]
    queue = iter(pieces)
    rest = None
    for length in [capacity] * (total // capacity) + powers:
        sequence: list[Piece] = []
        while length:
            head, rest = (rest or next(queue)).cut(length)
            sequence.append(head)
            length -= len(head.ids)
        yield sequence


def _packer(content: str, end_id: int, capacity: int, with_ids: bool):
    """Encodes the documents of a task and gives the rows of its sequences."""
    schema = pa.schema([(name, pa.int64()) for name in _COLUMNS] + ([("ids", pa.list_(pa.int32()))] if with_ids else []))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encode = text_encoder(content)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                yield Piece(doc_id, 0, ids, len(ids))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        tokens = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        first = TaskContext.get().partitionId() << _TASK_BITS
        for number, sequence in enumerate(fill_sequences(documents(batches), capacity), first):
            offset = 0
            for doc_id, start, ids, doc_tokens in sequence:
                row = (doc_id, start, len(ids), zlib.crc32(ids), doc_tokens, number, offset)
                rows.append((*row, ids.astype(np.int32)) if with_ids else row)
                offset += len(ids)
            tokens += offset
            if len(rows) >= _FLUSH_ROWS or tokens >= _FLUSH_TOKENS:
                yield batch()
                rows, tokens = [], 0
        if rows:
            yield batch()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, with_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every token of ``docs`` in exactly one piece, every piece at its place in a sequence.

    ``tokenizer`` is the content of a byte-level tokenizer file; ``end_id`` closes every document. Returns
    ``(id, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` and, on request, the ``ids``
    themselves. A null text is an empty one and gives the closing id alone. Repeated rows and rows without
    an id are packed like others. Extra columns of ``docs`` are ignored; an empty table gives no pieces.

    One pass without a shuffle: a sequence lies within one partition, so a repeated task gives it again.
    The result is computed anew whenever it is read; store it to read it more than once.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    schema = ", ".join(f"{name} bigint" for name in _COLUMNS) + (", ids array<int>" if with_ids else "")
    return texts.mapInArrow(_packer(tokenizer, end_id, capacity, with_ids), schema).withColumnRenamed("doc_id", id_col)
