"""Near-duplicate documents: MinHash with tensored banding, every link confirmed on full shingle sets.

A document is the set of its distinct five-word runs. Two documents are linked when their sets share at
least 75 % of their union; a component is everything reachable over links.

1. Every text gets a sketch of 2 x ``BANDS`` small hashes, each made of ``ROWS`` MinHash values. A hash
   table is keyed by one hash of the first collection and one of the second, so ``BANDS`` squared tables
   cost only 2 x ``BANDS`` hashes. Rows are shuffled by the first hash alone; the second half of the key
   is compared where they meet. A pair at exactly 75 % misses all tables about once in 10,000 times.
2. Documents that meet in a table with similar sketches form candidate clusters.
3. Within a cluster, full sets decide. Documents already joined are not compared again.

Identical sets are merged first, so copies never meet. A bucket or cluster too large for one task is cut
into blocks, and each pair of blocks is a task of its own: nothing is capped, dropped or sampled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import salted_lookup, sorted_runs, stored
from tessera.llm.words import mix, shingle_sets, text_groups

BANDS, ROWS = 12, 2
WIDTH = 2 * BANDS * ROWS
# A pair at 75 % agrees on 36 of the 48 values on average; fewer than 22 has odds of about 1 in 100,000.
LIKELY = 22
BUCKET_BLOCK = 4096          # documents of one bucket compared in one task
CLUSTER_BLOCK = 1_000_000    # shingles of one cluster compared in one task
_SEEDS = mix(np.arange(1, WIDTH + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch binary"


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for n, data, ends in text_groups(x.as_py() for x in batch.column(1)):
            values, sizes = shingle_sets(data, ends)
            filled = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[filled]
            lows = np.zeros((n, WIDTH), np.uint32)
            marks = np.zeros((2, n), np.uint64)
            if len(starts):
                for k, seed in enumerate(_SEEDS):
                    lows[filled, k] = np.minimum.reduceat(values * seed, starts) >> np.uint64(32)
                marks[0, filled] = np.add.reduceat(mix(values), starts)
                marks[1, filled] = np.bitwise_xor.reduceat(mix(values + np.uint64(1)), starts)
            bands = np.ascontiguousarray(lows[:, :BANDS * ROWS]).view(np.int64)
            marks = marks.view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(done, n), pa.array(sizes),
                pa.array(marks[0], mask=~filled), pa.array(marks[1], mask=~filled),
                pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, bands.ravel()),
                pa.Array.from_buffers(pa.binary(), n, [
                    None, pa.py_buffer(np.arange(n + 1, dtype=np.int32) * (4 * WIDTH)), pa.py_buffer(lows.tobytes())]),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])
            done += n


def _spread(linked, n: int) -> np.ndarray:
    """Component of each of ``n`` items; ``linked(i, rest)`` tells which of ``rest`` link to item ``i``.

    Items found once are never compared with each other, only with those not yet reached.
    """
    root = np.arange(n)
    rest = np.arange(n)
    while len(rest):
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            if hit.any():
                found = rest[hit]
                root[found] = first
                queue.extend(found.tolist())
                rest = rest[~hit]
    return root


def _links(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch | None:
    joined = np.flatnonzero(root != np.arange(len(ids)))
    if not len(joined):
        return None
    return pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[root[joined]])], ["a", "b"])


def _bucket_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely links of the documents that share one hash of the first collection."""
    for run in sorted_runs(batches, ["band", "value", "block"]):
        ids = run.column("doc_id").to_numpy()
        sketch = np.frombuffer(b"".join(run.column("sketch").to_pylist()), np.uint32).reshape(-1, WIDTH)
        second = np.ascontiguousarray(sketch[:, BANDS * ROWS:]).view(np.uint64)

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            meet = (second[rest] == second[i]).any(axis=1)
            meet[meet] = (sketch[rest[meet]] == sketch[i]).sum(axis=1) >= LIKELY
            return meet

        links = _links(ids, _spread(linked, len(ids)))
        if links:
            yield links


def _confirmed_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of one cluster (or of two blocks of it), decided on full sets."""
    for run in sorted_runs(batches, ["cluster", "block"]):
        ids = run.column("doc_id").to_numpy()
        parts, lengths = [], []
        for _, data, ends in text_groups(x.as_py() for x in run.column("text")):
            values, sizes = shingle_sets(data, ends)
            parts.append(values)
            lengths.append(sizes)
        sizes = np.concatenate(lengths)
        names, flat = np.unique(np.concatenate(parts), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(len(names), np.int32)
        held: dict[str, np.ndarray] = {"rest": np.zeros(0, np.int64)}

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            if len(held["rest"]) != len(rest) or held["rest"][0] != rest[0]:
                keep = np.zeros(len(sizes), bool)
                keep[rest] = True
                held.update(rest=rest, flat=flat[np.repeat(keep, sizes)], starts=np.cumsum(sizes[rest]) - sizes[rest])
            own = flat[starts[i]:starts[i] + sizes[i]]
            marked[own] = 1
            common = np.add.reduceat(marked[held["flat"]], held["starts"]).astype(np.int64)
            marked[own] = 0
            return 100 * common >= 75 * (sizes[rest] + sizes[i] - common)

        links = _links(ids, _spread(linked, len(ids)))
        if links:
            yield links


def _block_pairs(spread: Column, blocks: Column) -> Column:
    """Every pair of blocks that a row takes part in; one pair if there is one block."""
    own = F.pmod(F.xxhash64(spread), blocks)
    return F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1),
                       lambda other: F.least(own, other) * blocks + F.greatest(own, other))


def _clusters(sketches: DataFrame, block: int) -> DataFrame:
    """``(node, component)``: documents with a likely link, by candidate cluster."""
    rows = sketches.select("doc_id", F.posexplode("bands").alias("band", "value"))
    crowds = rows.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(block)).cast("bigint")
    dealt = rows.join(crowds, ["band", "value"]).select(
        "doc_id", "band", "value", F.explode(_block_pairs(F.col("doc_id"), blocks)).alias("block"))
    together = dealt.join(sketches.select("doc_id", "sketch"), "doc_id").repartition(
        "band", "value", "block").sortWithinPartitions("band", "value", "block")
    return connected_components(together.mapInArrow(_bucket_links, "a bigint, b bigint"), "near-candidates")


def find_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    bucket_block: int = BUCKET_BLOCK, cluster_block: int = CLUSTER_BLOCK) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    A component is named by its smallest id, and that document is kept. Texts that are null or have no
    words are linked with nothing. Rows that repeat an id must repeat its text, and share its decision.
    Rows without an id are left out. Extra columns of ``docs`` are ignored; an empty table gives no rows.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    every = stored(texts.mapInArrow(_sketches, _SKETCH), "near-sketches")
    sets = every.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    first = every.join(sets.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    clusters = _clusters(first, bucket_block).select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    members = clusters.join(first.select("doc_id", "n_shingles"), "doc_id")
    weights = members.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"))
    blocks = F.ceil(F.col("weight") / F.lit(cluster_block)).cast("bigint")
    dealt = members.join(weights, "cluster").select("doc_id", "cluster", _block_pairs(F.col("doc_id"), blocks).alias("blocks"))
    together = texts.join(dealt, "doc_id").select("doc_id", "text", "cluster", F.explode("blocks").alias("block"))
    links = together.repartition("cluster", "block").sortWithinPartitions("cluster", "block").mapInArrow(
        _confirmed_links, "a bigint, b bigint")
    joined = connected_components(links, "near-links").withColumnsRenamed({"node": "doc_id", "component": "component_id"})
    classes = sets.join(joined, "doc_id", "left").where("copies > 1 or component_id is not null").select(
        "set_a", "set_b", F.coalesce("component_id", "doc_id").alias("component_id"))
    found = salted_lookup(every.select("doc_id", "n_shingles", "set_a", "set_b"), classes, ["set_a", "set_b"], F.col("doc_id"))
    component = F.coalesce("component_id", "doc_id")
    return found.select(F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one document per component, with all their columns.

    Rows without an id all stay.
    """
    gone = find_components(docs, id_col, text_col).where(~F.col("kept")).select(id_col)
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
