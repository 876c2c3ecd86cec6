"""Fingerprints and BK-trees against plain computations on rows made for the tests."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import fingerprints

SCHEMA = "doc_id bigint, text string, bits string, component_id string"


def _fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _components(marks):
    root = list(range(len(marks)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(marks)), 2):
        if (marks[i] ^ marks[j]).bit_count() <= 2:
            a, b = sorted((top(i), top(j)))
            root[b] = a
    return [top(i) for i in range(len(marks))]


def _texts():
    rng = random.Random(11)
    vocabulary = [f"W{i}" for i in range(300)]
    texts = [None, "", " \t", "one", "ONE", "one  two", "a b c", "a b c d", "É é", "é é", "x" * 100_000, "a\x0bb\x1cc d",
             "word " * 400_000, " ".join(vocabulary * 900)]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(40, 400))
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return texts + texts[-5:]


@pytest.mark.parametrize("shard", [fingerprints.SHARD, 3])
def test_matches_brute_force(spark, shard):
    texts = _texts()
    marks = [_fingerprint(t) for t in texts]
    want = [(i, f"{m:016x}", c) for i, (m, c) in enumerate(zip(marks, _components(marks)))]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(map(tuple, fingerprints.near_fingerprints(docs, shard=shard).collect())) == want
    assert len({c for _, _, c in want}) < len(texts) - 20


def test_hash_equals_the_engines_own(spark):
    texts = ["one", "a b", "é é"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.xxhash64("t")).collect()
    assert [r[0] % 2**64 for r in rows] == [fingerprints.fingerprint(t.encode()) for t in texts]


def test_trees_find_all_within_the_radius():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 40, np.uint64)
    bits = np.unique(centres[rng.integers(0, 40, 900)] ^ (np.uint64(1) << rng.integers(0, 64, 900, np.uint64)) ^
                     (np.uint64(1) << rng.integers(0, 5, 900, np.uint64)))
    rng.shuffle(bits)
    tree = np.sort(rng.integers(0, 3, len(bits)))
    roots, child = fingerprints.build_trees(bits, tree)
    start = roots[np.searchsorted(tree[roots], tree)]
    got = {(int(q), int(r)) for qs, rs in fingerprints.search_trees(bits, child, bits, start) for q, r in zip(qs, rs)}
    apart = np.bitwise_count(bits[:, None] ^ bits[None, :])
    assert got == {(int(q), int(r)) for q, r in np.argwhere((apart <= 2) & (tree[:, None] == tree[None, :]))}


def test_lots_are_cut_between_trees(monkeypatch):
    monkeypatch.setattr(fingerprints, "HELD_ROWS", 4)
    value = np.repeat(np.arange(9), [1, 5, 2, 2, 9, 1, 1, 3, 6])
    zeros = np.zeros(len(value), np.int64)
    rows = pa.table({"part": zeros, "value": value, "shard": zeros, "other": zeros, "bits": np.arange(len(value))})
    lots = list(fingerprints._whole_trees(iter(rows.to_batches(max_chunksize=3))))
    assert np.concatenate([lot["bits"] for lot in lots]).tolist() == list(range(len(value)))
    assert sum(len(set(lot["value"])) for lot in lots) == 9 and len(lots) > 3


def test_empty_table(spark):
    assert fingerprints.near_fingerprints(spark.createDataFrame([], SCHEMA)).isEmpty()
