"""Erasure of the personal rows of deleted customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.dims import DELETE_OP
from tessera.operators.joins import spread_join

TABLES = ("bronze_user_events", "bronze_user_posts", "customer_updates")


def deleted_customers(changes: DataFrame) -> DataFrame:
    """``deleted_id`` of every customer whose latest change is a deletion; one inserted again is not deleted."""
    last = changes.groupBy("customer_id").agg(F.max_by("op", "change_seq").alias("op"))
    return last.where(F.upper(F.trim("op")) == DELETE_OP).select(F.col("customer_id").alias("deleted_id"))


def kept_rows(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What stays of the click stream, the posts and the change feed, row by row unchanged.

    The deletions themselves stay in the feed, so rows that arrive later can be erased too. Rows without a
    user stay.
    """
    deleted = deleted_customers(frames["customer_updates"])
    owner = {"bronze_user_events": F.trim("user_id"), "bronze_user_posts": F.col("user_id").cast("string"),
             "customer_updates": F.when(F.upper(F.trim("op")) != DELETE_OP, F.col("customer_id"))}
    kept = {}
    for name in TABLES:
        rows = frames[name]
        kept[name] = spread_join(rows.withColumn("deleted_id", owner[name]), deleted, ["deleted_id"], rows.columns,
                                 "left_anti").select(*rows.columns)
    return kept


def erase_customers(frames: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the kept rows of every table below ``target``; report total, erased and kept rows per table."""
    reports = []
    for name, kept in kept_rows(frames).items():
        kept.write.mode("errorifexists").parquet(f"{target}/{name}")
        stored = kept.sparkSession.read.schema(kept.schema).parquet(f"{target}/{name}")
        for rows, column in ((frames[name], "total_rows"), (stored, "kept_rows")):
            reports.append(rows.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("kind"), "n"))
    counts = reduce(DataFrame.unionByName, reports).groupBy("table_name").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind) for kind in ("total_rows", "kept_rows")])
    return counts.select("table_name", "total_rows", (F.col("total_rows") - F.col("kept_rows")).alias("erased_rows"), "kept_rows")


# Cross-check SQL (DuckDB).
ERASE_CUSTOMERS_SQL = """
with d as (select customer_id from customer_updates group by 1 having upper(trim(arg_max(op, change_seq), ' ')) = 'D'),
r as (
  select 'bronze_user_events' as table_name, trim(user_id, ' ') in (from d) as gone from bronze_user_events
  union all select 'bronze_user_posts', user_id::varchar in (from d) from bronze_user_posts
  union all select 'customer_updates', customer_id in (from d) and upper(trim(op, ' ')) <> 'D' from customer_updates)
select table_name, count(*) as total_rows, count(*) filter (gone) as erased_rows,
       count(*) - count(*) filter (gone) as kept_rows
from r group by 1
"""
