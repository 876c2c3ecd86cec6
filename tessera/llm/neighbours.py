"""Nearest neighbours by largest inner product, with p-stable hashing and many probes.

Vectors are lifted to unit length so that the largest inner product is the smallest distance. Rows are dealt
evenly into blocks; each task holds one block of rows and one of queries, so copies of a vector make no
task larger. A table cuts a few random projections into slots; a bucket is one slot of each. A sample of the
rows bounds how far the last neighbour wanted by each query can be. For a neighbour at that distance, the
chance to lie in a bucket follows from the query's place in the slots. A query visits buckets in falling order of that chance until the sum reaches ``SUCCESS``. Candidates of all tables
are ranked by their exact inner products.
"""

from __future__ import annotations

from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES, PROJECTIONS, SLOT = 2, 4, 1.5
SUCCESS = 0.93               # chance of each table to find a neighbour; both miss far less often than either
ROW_BLOCK, QUERY_BLOCK = 16_384, 4096
_STEP, _LEAST = 256, 128
_SAMPLE = 2048                # rows that bound the distance of a query's neighbours
_RESULT = "query_id bigint, vec_id bigint, score double"
_erf = np.vectorize(erf, otypes=[float])


def _below(x: np.ndarray) -> np.ndarray:
    """Share of a normal distribution below ``x``."""
    grid = np.linspace(-6, 6, 2401)
    return np.interp(x, grid, (1 + _erf(grid / np.sqrt(2))) / 2)


def _visits(rows: np.ndarray, queries: np.ndarray, distance: np.ndarray, seed: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows of each bucket of one table, and which buckets each query visits."""
    rng = np.random.default_rng(seed)
    lines, shift = rng.normal(size=(rows.shape[1], PROJECTIONS)), rng.uniform(0, SLOT, PROJECTIONS)
    slots = np.floor((rows @ lines + shift) / SLOT).astype(np.int64)
    buckets, member, sizes = np.unique(slots, axis=0, return_inverse=True, return_counts=True)
    groups = np.split(np.argsort(member.ravel(), kind="stable"), np.cumsum(sizes)[:-1])
    places = (queries @ lines + shift)[:, None, :]
    low, distance = buckets[None] * SLOT, distance[:, None, None]
    chance = np.prod(_below((low + SLOT - places) / distance) - _below((low - places) / distance), axis=2)
    order = np.argsort(-chance, axis=1)
    ranked = np.take_along_axis(chance, order, axis=1)
    # Chances of buckets without rows do not count: a neighbour lies in one that exists.
    before = (np.cumsum(ranked, axis=1) - ranked) / np.maximum(ranked.sum(axis=1, keepdims=True), 1e-300)
    found = np.cumsum(sizes[order], axis=1) - sizes[order]
    visited = np.zeros(chance.shape, bool)
    np.put_along_axis(visited, order, (before < SUCCESS) | (found < _LEAST), axis=1)
    return groups, visited


def _search(top: int, largest: float):
    def run(table: pa.Table) -> pa.Table:
        width = len(table["vector"][0])
        ids = table["vec_id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width).astype(np.float64)
        asks = table["asks"].to_numpy(zero_copy_only=False)
        order = np.argsort(ids, kind="stable")
        own = order[~asks[order]]
        row_ids, rows = ids[own], vectors[own]
        query_ids, queries = ids[asks], vectors[asks]
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(rows) and len(queries):
            unit = rows / largest
            unit = np.column_stack([unit, np.sqrt(np.maximum(1 - (unit * unit).sum(axis=1), 0))])
            asked = np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])
            sample = unit[::-(-len(unit) // _SAMPLE)]
            for begin in range(0, len(queries), _STEP):
                part = slice(begin, begin + _STEP)
                # The last neighbour wanted is at most as far as that among some of the rows. Each query has its own
                # bound: those with many copies say nothing about the others.
                near = np.partition(2 - 2 * asked[part] @ sample.T, min(top, len(sample) - 1), axis=1)[:, min(top, len(sample) - 1)]
                distance = np.maximum(np.sqrt(np.maximum(near, 0)), 0.05)
                scores = np.full((len(queries[part]), len(rows)), -np.inf)
                for seed in range(TABLES):
                    groups, visited = _visits(unit, asked[part], distance, seed)
                    for number, group in enumerate(groups):
                        who = np.flatnonzero(visited[:, number])
                        if len(who):
                            scores[np.ix_(who, group)] = queries[part][who] @ rows[group].T
                last = min(top, len(rows) - 1)
                least = -np.partition(-scores, last, axis=1)[:, last]
                for i, query_id in enumerate(query_ids[part]):
                    # Equal vectors must score equally, so the few best are computed again one by one.
                    near = np.flatnonzero((scores[i] >= least[i] - 1e-9 * abs(least[i]) - 1e-12) & (scores[i] > -np.inf) & (row_ids != query_id))
                    exact = (rows[near] * queries[begin + i]).sum(axis=1)
                    best = np.argsort(-exact, kind="stable")[:top]
                    found[0].append(np.full(len(best), query_id))
                    found[1].append(row_ids[near[best]])
                    found[2].append(exact[best])
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, found))))

    return run


def nearest(vectors: DataFrame, every: int = 20, top: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` nearest rows of every row whose id ``every`` divides.

    Rows with a null id and vectors that are null, zero, or hold null or non-finite numbers take no part, nor
    do those of another length than most. Equal scores go to the smaller id. Repeated rows are one row.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    limit = F.lit(float("inf"))
    fine = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < limit), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(fine)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("largest"))
    usual = sizes.orderBy(F.desc("n"), "width").first()
    if usual is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    rows = rows.where(F.size("vector") == usual["width"]).withColumn("spread", F.xxhash64("vec_id"))
    row_blocks, query_blocks = -(-usual["n"] // ROW_BLOCK), -(-usual["n"] // (every * QUERY_BLOCK))

    def dealt(own: str, blocks: int, other: str, others: int, part: DataFrame, asks: bool) -> DataFrame:
        return part.select("vec_id", "vector", F.lit(asks).alias("asks"), F.pmod("spread", F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other))

    both = dealt("rows", row_blocks, "queries", query_blocks, rows, False).unionByName(
        dealt("queries", query_blocks, "rows", row_blocks, rows.where(F.col("vec_id") % every == 0), True))
    found = both.groupBy("rows", "queries").applyInArrow(_search(top, usual["largest"]), _RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")
