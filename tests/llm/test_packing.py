"""Packing: every id lies in one piece, sequences are gapless, and ids equal those of the tokenizers library."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import Piece, fill_sequences, pack_documents
from tessera.llm.tokens import read_tokenizer

SCHEMA = "doc_id bigint, text string, length string, share string"
TEXTS = [None, "", " ", "a", "a", "<|endoftext|> in the middle <|endoftext|>", "don't  stop\n\n\n now 12½ é中文 😀",
         "x" * 50_000, "\n" * 1_000_000 + "a", "plain words " * 9000] + [f"short text {i} " * (i % 90) for i in range(400)]


@pytest.mark.parametrize("capacity", [2048, 64])
def test_pieces_rebuild_documents_and_fill_sequences(spark, capacity):
    content = read_tokenizer("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(TEXTS)], SCHEMA).repartition(5)
    rows = pack_documents(docs, content, end_id=1, capacity=capacity, with_ids=True).collect()
    exact = Tokenizer.from_str(content)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
    for i, text in enumerate(TEXTS):
        want = exact.encode(text or "", add_special_tokens=False).ids + [1]
        got = sorted(by_doc[i], key=lambda r: r.start)
        assert [x for r in got for x in r.ids] == want
        assert [r.start for r in got] == np.cumsum([0] + [r.length for r in got])[:-1].tolist()
        assert {r.doc_tokens for r in got} == {len(want)}
    short = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        total = sum(r.length for r in pieces)
        assert total <= capacity and total & (total - 1) == 0
        short += total < capacity
    assert short <= capacity.bit_length() ** 2


def test_empty_table_and_wrong_capacity(spark):
    docs = spark.createDataFrame([], SCHEMA)
    content = read_tokenizer("byte_bpe_50k.json")
    assert pack_documents(docs, content, end_id=1).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, content, end_id=1, capacity=1000)


def test_documents_that_fit_stay_whole_but_for_one_a_sequence():
    lengths = [int(n) for n in np.random.default_rng(5).integers(1, 3000, 5000)]
    documents = [Piece(i, 0, np.zeros(n, "<u4"), n) for i, n in enumerate(lengths)]
    sequences = list(fill_sequences(iter(documents), 2048))
    cuts = sum(len(pieces) for pieces in sequences) - len(documents)
    assert sum(len(p.ids) for pieces in sequences for p in pieces) == sum(lengths)
    assert cuts <= len(sequences)
    assert len(sequences) <= sum(lengths) // 2048 + 11


def test_a_class_fills_sequences_with_its_fixed_count():
    documents = [Piece(i, 0, np.zeros(n, "<u4"), n) for i, n in enumerate([32, 16, 64, 16, 32, 16, 16])]
    assert [[p.doc_id for p in pieces] for pieces in fill_sequences(documents, 64)] == [[2], [0, 4], [1, 3, 5, 6]]
