"""How much the sources of each language differ in their words, from exact integer statistics.

Every (language, source) group gives each kept term a smoothed frequency in parts per billion. Two groups
differ by the sum of (p - q)^2 / (p + q) over all kept terms, rounded down term by term.

Most groups lack most terms, so the sum over all terms is never walked through for each pair of sources:

* the value of a term that both sources lack is the same for all such terms;
* a term that only one of them has differs from that by an amount that depends on its count alone;
* terms that both have are corrected with a frequent-pattern tree. The counts of a term, in the order of the
  sources, are a path; terms with the same beginning share its nodes. Every node is combined once with each
  of its ancestors, weighted by the number of terms that run through it.

A language must have few enough sources for a row per pair of them, which is the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import salted_lookup, stored
from tessera.llm.words import spaced_pieces

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
HELD_TERMS = 400_000   # distinct terms that a task counts before it passes them on
HELD_NODES = 1_000_000  # nodes of a task's tree before its corrections are passed on
_SCALE = 1_000_000_000
# A-Z become a-z; a-z and every byte of a non-ASCII character stay; all others separate terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_COUNTS = "lang string, source string, term binary, n bigint, docs bigint"


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per group; one row without a term for every group."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def found() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = [None, *n]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()),
                pa.array([0, *n.values()], pa.int64()), pa.array([0, *[docs[t] for t in n]], pa.int64()),
            ], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            before, seen = len(n), set()
            for piece in spaced_pieces((text or b"").translate(_LETTERS)):
                terms = piece.split()
                n.update(terms)
                seen.update(terms)
            docs.update(seen)
            held += len(n) - before
            if held > HELD_TERMS:
                yield from found()
                counts, held = {}, 0
    yield from found()


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shared_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the terms that two sources share, from a tree of the rows of this task."""
    nodes: dict[tuple, int] = {}
    above, source, own, absent, terms, langs = [], [], [], [], [], []

    def corrections() -> Iterator[pa.RecordBatch]:
        up, at, p, p0, weight = (np.array(x, np.int64) for x in (above, source, own, absent, terms))
        lang = np.array(langs, object)
        node, ancestor = np.arange(len(up)), up
        while True:
            real = ancestor >= 0
            node, ancestor = node[real], ancestor[real]
            if not len(node):
                return
            a, b = ancestor, node
            value = weight[b] * (_difference(p[a], p[b]) - _difference(p[a], p0[b]) - _difference(p0[a], p[b])
                                 + _difference(p0[a], p0[b]))
            yield pa.RecordBatch.from_arrays([pa.array(lang[b]), pa.array(at[a]), pa.array(at[b]), pa.array(value)],
                                             ["lang", "a", "b", "value"])
            ancestor = up[ancestor]

    for batch in batches:
        items = batch.column(1)
        flat = items.flatten()
        place, p, p0 = (flat.field(k).to_pylist() for k in range(3))
        start = 0
        for lang, size, count in zip(batch.column(0).to_pylist(), items.value_lengths().to_pylist(), batch.column(2).to_pylist()):
            at: int | str = lang
            for i in range(start, start + size):
                key = (at, place[i], p[i])
                node = nodes.get(key)
                if node is None:
                    node = nodes[key] = len(above)
                    above.append(at if i > start else -1)
                    for values, value in ((source, place[i]), (own, p[i]), (absent, p0[i]), (terms, 0), (langs, lang)):
                        values.append(value)
                terms[node] += count
                at = node
            start += size
        if len(above) > HELD_NODES:
            yield from corrections()
            nodes.clear()
            for values in (above, source, own, absent, terms, langs):
                values.clear()
    yield from corrections()


def _frequency(count: str, total: str) -> Column:
    """Smoothed share of a term in parts per billion; exact, as decimals have room for any count."""
    return F.expr(f"1 + (cast({_SCALE} as decimal(10, 0)) * cast({count} + 2 as decimal(20, 0))) "
                  f"div cast({total} + 2 * kept_terms as decimal(20, 0))")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
               least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every (language, source) group of ``docs``.

    Part ``pair`` has a row for each other source of the language, however small the difference. Part
    ``term`` has the ``top`` terms that set the group apart from its language as a whole because it uses
    them more. Terms are runs of ASCII letters and non-ASCII characters, kept if ``least_documents`` documents
    of the language have them. Ranks start at 1, greatest value first, ties in the byte order of the items.

    Null texts, languages and sources count as empty. A group without terms still has its pairs; a language
    without kept terms gives the value 0. Repeated rows count each time, extra columns are ignored, and an
    empty table gives no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source"),
                        F.col(text_col).cast("binary").alias("text"))
    counts = stored(texts.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")

    kept = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least_documents).drop("docs")
    terms = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    languages = terms.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count(F.lit(1)).alias("kept_terms"), F.sum("lang_n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_name = Window.partitionBy("lang").orderBy("source")
    groups = stored(
        counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left").fillna(0, ["total", "kept_terms", "lang_total"])
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("p0", F.when(F.col("kept_terms") > 0, _frequency("0", "total")).otherwise(1)), "source-groups")

    rows = salted_lookup(terms, groups, ["lang", "source"], F.col("term")).withColumns(
        {"p": _frequency("n", "total"), "q": _frequency("lang_n", "lang_total")})
    marked = rows.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                        _gap("p", "q").alias("value"))
    pairs = _pair_values(rows, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, marked)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))


def _pair_values(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the difference of each group from every other source of its language."""
    others = groups.select("lang", F.col("place").alias("b"), F.col("p0").alias("q0"))
    # A term that only one source has; how often each frequency occurs is all that counts.
    alone = salted_lookup(rows.groupBy("lang", "place", "p", "p0").agg(F.count(F.lit(1)).alias("terms")), others, ["lang"], F.col("p")).where(
        "place <> b").groupBy("lang", F.least("place", "b").alias("a"), F.greatest("place", "b").alias("b")).agg(
        F.sum(F.col("terms") * (_gap("p", "q0") - _gap("p0", "q0"))).alias("value"))
    paths = rows.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct(
        F.col("place").cast("bigint").alias("place"), "p", "p0"))).alias("path")).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms"))
    shared = paths.mapInArrow(_shared_terms, "lang string, a bigint, b bigint, value bigint")
    corrections = alone.unionByName(shared).groupBy("lang", "a", "b").agg(F.sum("value").alias("correction"))

    first = groups.select("lang", F.col("place").alias("a"), F.col("source").alias("one"), "p0", "kept_terms")
    second = groups.select("lang", F.col("place").alias("b"), F.col("source").alias("other"), F.col("p0").alias("q0"))
    both = first.join(second, "lang").where("a < b").join(corrections, ["lang", "a", "b"], "left").select(
        "lang", "one", "other", (F.col("kept_terms") * _gap("p0", "q0") + F.coalesce("correction", F.lit(0))).alias("value"))
    return both.select("lang", "value", F.explode(F.array(
        F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
        F.struct(F.col("other").alias("source"), F.col("one").alias("item")))).alias("side")).select("lang", "side.*", "value")
