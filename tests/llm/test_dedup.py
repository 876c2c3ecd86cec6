"""Exact and near-duplicate detection against brute force on small rows made for the tests."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, near_dedup

SCHEMA = "doc_id bigint, text string, kept string, component_id string"


def _rows(texts):
    return [(i, t, "clash", None) for i, t in enumerate(texts)]


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def _shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(texts):
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        common, union = len(sets[i] & sets[j]), len(sets[i] | sets[j])
        if union and 100 * common >= 75 * union:
            a, b = sorted((top(i), top(j)))
            root[b] = a
    return [(i, len(sets[i]), top(i), top(i) == i) for i in range(len(texts))]


def _odd_texts():
    return [None, "", " ", "\t\n", "one", "ONE", "one two", "one  two", "a b c d e", "A b\tc d E", "É é", "é é",
            "x" * 100_000, "word " * 30_000, " ", "a b"]


def _varied_texts(seed, originals=12, copies=12):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(originals):
        base = rng.choices(vocabulary, k=rng.randint(5, 160))
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 12))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda c: F.substring(exact_dedup.sha256_hex(c), 1, 1)])
def test_exact_copies_match_brute_force(spark, digest):
    texts = _odd_texts() + ["hot copy"] * 300 + ["hot  copy\r"] * 50 + [f"text {i % 40}" for i in range(90)]
    first, size = {}, {}
    for i, t in enumerate(texts):
        first.setdefault(_normal(t), i)
        size[_normal(t)] = size.get(_normal(t), 0) + 1
    got = exact_dedup.label_copies(spark.createDataFrame(_rows(texts), SCHEMA), digest=digest).collect()
    assert {tuple(r)[:4] for r in got} == {
        (i, first[_normal(t)], size[_normal(t)], first[_normal(t)] == i) for i, t in enumerate(texts)}
    assert len(got) == len(texts)
    if digest is exact_dedup.sha256_hex:
        assert {r.doc_id: r.text_sha256 for r in got} == {
            i: hashlib.sha256(_normal(t).encode()).hexdigest() for i, t in enumerate(texts)}


def test_dropping_exact_copies_keeps_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, "a b", "x", None), (0, "a  b", "y", None), (None, "a b", "z", None)], SCHEMA)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.kept for r in kept.collect()) == ["y", "z"]


@pytest.mark.parametrize("blocks", [{}, {"bucket_block": 3, "cluster_block": 400}])
def test_near_copies_match_brute_force(spark, blocks):
    texts = _odd_texts() + _varied_texts(5)
    got = near_dedup.find_components(spark.createDataFrame(_rows(texts), SCHEMA), **blocks).collect()
    assert sorted(map(tuple, got)) == _components(texts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.label_copies(docs).count() == 0
    assert near_dedup.find_components(docs).count() == 0
    assert near_dedup.drop_near_copies(docs).count() == 0
