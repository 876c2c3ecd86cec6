"""Near copies by 64-bit fingerprints, found with BK-trees.

A fingerprint keeps the majority of each bit over the hashes of all three-word runs of a text, so similar texts
differ in few bits. Documents are linked when their fingerprints differ in at most ``RADIUS`` bits; a component
is everything reachable over links.

Two such fingerprints agree in at least one of ``RADIUS + 1`` parts of their bits. They are therefore dealt by
part and value, and only those that share a part meet. Each shard of up to ``SHARD`` of them is a BK-tree:
the children of a node are keyed by their exact distance from it, and a search follows only the edges within
the radius of its own distance. A part value with more fingerprints has several trees, each of which every
fingerprint of that value searches, shard by shard, in tasks of their own.

The trees are sent to the fingerprints by a shuffle instead of a broadcast, because all trees together grow
with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import salted_lookup, stored
from tessera.llm.words import spaced_pieces

RADIUS = 2
SHARD = 4096            # fingerprints of one tree
HELD_ROWS = 50_000      # rows whose trees are searched together in a task
HELD_LINKS = 2_000_000  # links held before they are reduced to components
SEED = 42
_SPACES = bytes(32 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, width: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text; zero for a text without words."""
    ones, total = np.zeros(64, np.int64), 0
    carried: list[bytes] = []
    for piece in spaced_pieces(text.translate(_SPACES)):
        words = carried + piece.split()
        if len(words) >= width:
            hashes = _run_hashes(words, width)
            ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
            total += len(hashes)
        carried = words[1 - width:] if len(words) >= width else words
    if not total and carried:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0]) if total else 0


def _run_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, taken as slices of the joined words."""
    joined = memoryview(b" ".join(words))
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    bounds = zip(starts[:-width].tolist(), (starts[width:] - 1).tolist())
    return np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in bounds], np.uint64)


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text or b"") for text in batch.column(1).to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def build_trees(bits: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees over distinct ``bits``, one for each value of the sorted ``tree``.

    Returns the first row of each tree, its root, and ``child``: ``child[i, d]`` is the child of row ``i`` at
    distance ``d``, or -1. Rows sink level by level; the first that reaches a free edge takes it.
    """
    roots = np.flatnonzero(np.diff(tree, prepend=tree[:1] - 1))
    child = np.full((len(bits), 65), -1, np.int32)
    sinking = np.setdiff1d(np.arange(len(bits)), roots)
    at = roots[np.searchsorted(tree[roots], tree[sinking])]
    while len(sinking):
        edge = at * 65 + np.bitwise_count(bits[sinking] ^ bits[at])
        taken, first = np.unique(edge, return_index=True)
        child.reshape(-1)[taken] = sinking[first]
        at = child.reshape(-1)[edge].astype(np.int64)
        on = at != sinking
        sinking, at = sinking[on], at[on]
    return roots, child


def search_trees(bits: np.ndarray, child: np.ndarray, wanted: np.ndarray, root: np.ndarray,
                 radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (index into ``wanted``, row) at most ``radius`` bits apart; each search starts at its ``root``."""
    query, at = np.arange(len(wanted)), root
    while len(query):
        distance = np.bitwise_count(wanted[query] ^ bits[at]).astype(np.int64)
        near = distance <= radius
        yield query[near], at[near]
        edges = distance[:, None] + np.arange(-radius, radius + 1)
        following = np.where((edges >= 0) & (edges <= 64), child[at[:, None], np.clip(edges, 0, 64)], -1)
        query, at = np.repeat(query, 2 * radius + 1), following.ravel().astype(np.int64)
        query, at = query[at >= 0], at[at >= 0]


def _lowest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The lowest of ``n`` items that each can reach over the links ``a``-``b``."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        after = low.copy()
        for side in (a, b, low[a], low[b]):
            np.minimum.at(after, side, least)
        after = after[after]
        if (after == low).all():
            return low
        low = after


def _whole_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Rows in lots of about ``HELD_ROWS``, cut only between trees; the rows come sorted by tree."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            if sum(b.num_rows for b in held) < HELD_ROWS:
                continue
        if not held:
            return
        table = pa.Table.from_batches(held)
        rows = {name: table.column(name).to_numpy() for name in table.column_names}
        fresh = np.zeros(table.num_rows, bool)
        for key in ("part", "value", "shard", "other"):
            fresh[1:] |= rows[key][1:] != rows[key][:-1]
        cut = table.num_rows if batch is None else int(np.flatnonzero(fresh)[-1]) if fresh.any() else 0
        if cut:
            yield {name: values[:cut] for name, values in rows.items()} | {"tree": np.cumsum(fresh[:cut])}
        held = table.slice(cut).to_batches()


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each shard and those that search it, as few as connect the same ones."""
    for rows in _whole_trees(batches):
        bits, ids, tree = rows["bits"].view(np.uint64), rows["doc_id"], rows["tree"]
        members = np.flatnonzero(rows["own"] == rows["shard"])
        searching = np.flatnonzero(rows["own"] == rows["other"])
        roots, child = build_trees(bits[members], tree[members])
        tree_root = dict(zip(tree[members][roots].tolist(), roots.tolist()))
        known = np.isin(tree[searching], tree[members][roots])
        searching = searching[known]
        start = np.array([tree_root[t] for t in tree[searching].tolist()], np.int64)
        low = np.arange(len(ids))
        for lot in range(0, len(searching), SHARD):
            part = searching[lot:lot + SHARD]
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for query, row in search_trees(bits[members], child, bits[part], start[lot:lot + SHARD]):
                found.append((part[query], members[row]))
                if sum(len(a) for a, _ in found) > HELD_LINKS:
                    low = _joined(low, found)
                    found = []
            low = _joined(low, found)
        joined = np.flatnonzero(low != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[low[joined]])], ["a", "b"])


def _joined(low: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``low`` after the links ``found`` join its groups."""
    known = np.flatnonzero(low != np.arange(len(low)))
    a, b = (np.concatenate([side, *ends]) for side, ends in zip((known, low[known]), zip(*found) if found else ((), ())))
    return _lowest_reachable(a, b, len(low))


def near_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard: int = SHARD) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``; a component is named by its smallest id.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer than three
    words is hashed as a whole. Null texts and texts without words have the fingerprint zero and are linked
    like any other. Equal fingerprints are merged before the search. Rows without an id are left out, rows
    that repeat one must repeat its text; extra columns are ignored, and an empty table gives no rows.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("doc_id"),
                                                         F.col(text_col).cast("binary").alias("text"))
    every = stored(texts.mapInArrow(_fingerprints, "doc_id bigint, bits bigint"), "fingerprints")
    distinct = stored(every.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")

    width = -(-64 // (RADIUS + 1))
    parts = F.array(*[F.shiftrightunsigned("bits", k * width).bitwiseAND((1 << width) - 1) for k in range(RADIUS + 1)])
    dealt = distinct.select("bits", "doc_id", F.posexplode(parts).alias("part", "value"))
    crowds = dealt.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "part", "value", F.ceil(F.col("n") / shard).cast("int").alias("shards"))
    # Row i of a crowd is in the tree of its own shard, and searches that tree and those of later shards.
    own = F.pmod(F.xxhash64("bits"), F.col("shards")).cast("int")
    meetings = salted_lookup(dealt, crowds, ["part", "value"], F.col("bits")).where("shards is not null").withColumn("own", own).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("_k")).select(
        "part", "value", F.greatest("own", "_k").alias("shard"), F.least("own", "_k").alias("other"), "own", "bits", "doc_id")
    keys = ["part", "value", "shard", "other"]
    links = meetings.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links, "a bigint, b bigint")
    components = connected_components(links, "fingerprint-links")
    classes = distinct.join(components, distinct.doc_id == components.node, "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id"))
    return salted_lookup(every, classes, ["bits"], F.col("doc_id")).select(
        F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
