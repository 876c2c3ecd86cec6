"""Nearest neighbours against brute force on vectors made for the tests."""

import numpy as np
import pytest

from tessera.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, rank string"


@pytest.mark.parametrize("rows,scaled", [(15, True), (6000, False), (6000, True)])
def test_recall_order_and_ties(spark, monkeypatch, rows, scaled):
    monkeypatch.setattr(neighbours, "ROW_BLOCK", 2500)
    rng = np.random.default_rng(rows)
    data = rng.normal(size=(rows, 24)).astype(np.float32)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    if scaled:
        data *= rng.uniform(0.3, 2, (rows, 1)).astype(np.float32)
    data[rows // 3:rows // 2] = data[0]  # copies
    odd = [(rows, None, ""), (rows + 1, [0.0] * 24, ""), (rows + 2, [float("nan")] * 24, ""), (None, [1.0] * 24, ""), (rows + 3, [1.0, None], "")]
    frame = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(data)] + odd, SCHEMA)
    got = {}
    for r in neighbours.nearest(frame).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, rows, 20))
    exact, hits = data.astype(np.float64), 0
    for query, found in got.items():
        scores = exact @ exact[query]
        ids = np.array([i for i, _ in found])
        assert np.allclose(scores[ids], [s for _, s in found], rtol=0, atol=1e-12) and query not in ids
        assert found == sorted(found, key=lambda x: (-x[1], x[0])) and len(found) == min(20, rows - 1)
        order = np.lexsort((np.arange(rows), -np.round(scores, 12)))
        hits += len(set(ids) & set(order[order != query][:20].tolist()))
    assert hits >= 0.93 * len(got) * min(20, rows - 1)


def test_recall_of_single_rows_among_groups_of_copies(spark):
    rows = 6000
    rng = np.random.default_rng(7)
    data = rng.normal(size=(rows, 24)).astype(np.float32)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    group = rng.permutation(rows)
    data[group[:2000]] = data[group[0]]
    for start in range(2000, 4000, 100):
        data[group[start:start + 100]] = data[group[start]]
    frame = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(data)], SCHEMA)
    got = {}
    for r in neighbours.nearest(frame).collect():
        got.setdefault(r.query_id, []).append(r.score)
    exact = data.astype(np.float64)
    single = [i for i in group[4000:].tolist() if i % 20 == 0]
    hits = 0
    for query in single:
        best = np.sort(np.delete(exact @ exact[query], query))[::-1][:20]
        hits += sum(score >= best[-1] - 1e-9 for score in got[query])
    assert hits >= 0.93 * 20 * len(single)


def test_empty_table(spark):
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA)).count() == 0
