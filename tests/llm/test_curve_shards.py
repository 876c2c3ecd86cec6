"""Hilbert order and shards on small rows made for the tests."""

import itertools
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.curve_shards import assign_shards, hilbert_index, write_shards

SCHEMA = "doc_id bigint, size bigint, lang string, _number string"


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dims))).T
    index = hilbert_index(points, bits)
    assert sorted(index) == list(range(points.shape[1]))
    steps = np.abs(np.diff(points[:, np.argsort(index)], axis=1)).sum(axis=0)
    assert set(steps) == {1}


@pytest.mark.parametrize("rows", [0, 3, 1003])
def test_shards_are_even_and_gapless(spark, rows, tmp_path):
    docs = spark.createDataFrame(
        [(i, None if i % 7 == 0 else i * i % 97, None if i % 5 == 0 else f"l-{i % 11}", None) for i in range(rows)], SCHEMA)
    docs = docs.drop("_number").withColumn("text", F.lit("t")).repartition(6)
    found = assign_shards(docs, ["size", "lang"], 16)
    got = found.collect()
    assert sorted(r.doc_id for r in got) == list(range(rows))
    counts = Counter(r.shard for r in got)
    assert all(s in range(16) for s in counts) and (rows < 16 or max(counts.values()) - min(counts.values()) <= 1)
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in counts.items() for i in range(n)}
    if rows > 100:
        path = os.path.join(tmp_path, "shards")
        write_shards(found, path)
        assert spark.read.parquet(path).groupBy("shard").count().count() == 16
        # A filter on one column needs only a few shards.
        assert len({r.shard for r in got if r.lang == "l-3"}) <= 9


def test_rows_without_id_and_repeated_ids_are_written_once(spark, tmp_path):
    rows = [(None, 1, "a", "x"), (None, 2, "b", "y"), (5, 3, "a", "p"), (5, 4, "b", "q"), (5, 4, "b", "q"), (6, 5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, size bigint, lang string, text string")
    path = os.path.join(tmp_path, "shards")
    write_shards(assign_shards(docs, ["size", "lang"], 2), path)
    written = spark.read.parquet(path).select(docs.columns).collect()
    assert Counter(map(tuple, written)) == Counter(rows)
