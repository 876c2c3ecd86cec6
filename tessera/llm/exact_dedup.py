"""Exact deduplication of whole texts, safe for texts that make up a large share of all rows.

Copies are merged in three steps: within each task, then within salted groups of a digest, then over
the winners of the salted groups. Rows merge only when their full texts are equal, at every step; the
digest only decides where they meet. Everything is made of Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import salted_lookup

# Runs of ASCII white space other than a single space.
_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def one_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _BLANKS, " ")


def sha256_hex(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per distinct text: ``(digest, check, keep_id, group_size)``; the smallest id stays."""
    content = one_spaced(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("keep_id"), content.alias("content"))
    rows = rows.select("keep_id", "content", digest(F.col("content")).alias("digest"),
                       F.pmod(F.xxhash64("keep_id"), F.lit(salts)).alias("salt"))
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.min("keep_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    merged = salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return merged.select("digest", F.xxhash64("content").alias("check"), "keep_id", "group_size")


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                 digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per row of ``docs``: ``(id, keep_id, group_size, kept, text_sha256)``.

    Null and empty texts are equal to each other. Rows find their group by digest and a second,
    independent hash. Rows that repeat an id share its decision; a row without an id stays out of the
    count of smallest ids and is kept only if all copies lack one. Extra columns of ``docs`` are ignored.
    """
    groups = find_copies(docs, id_col, text_col, salts, digest).where("group_size > 1")
    content = one_spaced(F.col(text_col))
    rows = docs.select(F.col(id_col), content.alias("content")).select(
        id_col, digest(F.col("content")).alias("digest"), F.xxhash64("content").alias("check"))
    found = salted_lookup(rows, groups, ["digest", "check"], F.col(id_col), salts)
    keep = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return found.select(
        F.col(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col(id_col).eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. Rows without an id all stay."""
    winners = find_copies(docs.where(F.col(id_col).isNotNull()), id_col, text_col, salts).select(
        F.col("keep_id").alias(id_col))
    staying = docs.join(winners, id_col, "left_semi").select(*docs.columns)
    return staying.unionByName(docs.where(F.col(id_col).isNull()))
