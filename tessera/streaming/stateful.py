"""Stateful streaming jobs over the bronze tables.

* ``start_dedup_stream`` keeps the first arrival of each event id. Within a
  micro-batch the earliest row per id wins (a partial aggregation); ids already
  seen are removed with an anti-join against a table of seen ids, partitioned
  by arrival date so that only the last 48 hours of it are read. Every batch
  replaces its own output partition, so a retried batch is written once.
* ``start_user_behavior_stream`` keeps the per-user summary current. A distinct
  count cannot be merged from per-batch counts, so each batch stores partial
  aggregates per (user, product); the summary is their re-aggregation and so
  does not depend on how the input was cut into batches. Every few batches the
  partials are consolidated into a snapshot, so reading the summary costs the
  number of distinct (user, product) pairs plus the batches since the snapshot.
* ``start_api_performance_stream`` is Spark's own streaming aggregation of the
  batch summary (all its aggregates merge), written as a complete result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.catalog import overwrite_partitions
from tessera.functions import utc_date
from tessera.operators import silver
from tessera.streaming.sinks import stream_foreach_batch

DEDUP_HOURS = 48
ORDER = ["ingestion_timestamp", "event_timestamp", "user_id", "event_type", "product_id"]


def _read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _overwrite_partition(df: DataFrame, path: str, partition_by: list[str]) -> None:
    overwrite_partitions(df, path, partition_by)


def first_arrivals(batch: DataFrame) -> DataFrame:
    """The earliest row of each non-NULL event id in one batch (NULL lowest in the tie-breaks)."""
    return batch.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min(F.struct(*ORDER)).alias("w")).select(
        "event_id", "w.user_id", "w.event_type", "w.product_id", "w.event_timestamp", "w.ingestion_timestamp")


def make_dedup_handler(output: str, seen: str, hours: int = DEDUP_HOURS):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        winners = first_arrivals(batch).persist()
        try:
            # Both limits are computed by Spark, in UTC, so the program's own time zone plays no part.
            since = F.min("ingestion_timestamp") - F.make_dt_interval(hours=F.lit(hours))
            horizon = winners.agg(F.unix_micros(since).alias("time"), utc_date(since).cast("string").alias("day")).first()
            known = _read_optional(spark, seen)
            fresh = winners
            if known is not None and horizon["time"] is not None:
                known = known.filter((F.col("batch_id") < batch_id)
                                     & (F.col("seen_date") >= F.lit(horizon["day"]).cast("date"))
                                     & (F.col("first_arrival") >= F.timestamp_micros(F.lit(horizon["time"]))))
                fresh = winners.join(known.select("event_id"), "event_id", "left_anti")
            fresh = fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            _overwrite_partition(fresh, output, ["batch_id"])
            ids = spark.read.parquet(output).filter(F.col("batch_id") == batch_id).select(
                "event_id", F.col("ingestion_timestamp").alias("first_arrival"),
                utc_date("ingestion_timestamp").alias("seen_date"), "batch_id")
            _overwrite_partition(ids, seen, ["seen_date", "batch_id"])
        finally:
            winners.unpersist()
    return handle


def start_dedup_stream(events: DataFrame, output: str, seen: str, checkpoint: str,
                       trigger: str = "30 seconds") -> StreamingQuery:
    return stream_foreach_batch(events, make_dedup_handler(output, seen), checkpoint, trigger=trigger,
                                query_name="dedup_events")


def behavior_partials(batch: DataFrame) -> DataFrame:
    """Per (user, product): rows and latest event time of one batch."""
    return batch.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("event_timestamp").alias("last_ts"))


COMPACT_EVERY = 10  # batches between consolidated snapshots of the partials


def _merge_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("user_id", "product_id").agg(
        F.sum("events").alias("events"), F.max("last_ts").alias("last_ts"))


def read_partials(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame | None:
    """The stored partials: the newest consolidated snapshot plus the batches after it.

    ``upto`` limits the view to batches up to that id (used while consolidating).
    """
    snapshots = _read_optional(spark, f"{root}/snapshots")
    batches = _read_optional(spark, f"{root}/batches")
    if batches is None:
        return None
    if upto is not None:
        batches = batches.filter(F.col("batch_id") <= upto)
        if snapshots is not None:
            snapshots = snapshots.filter(F.col("upto") <= upto)
    newest = None if snapshots is None else snapshots.agg(F.max("upto")).first()[0]
    cols = ["user_id", "product_id", "events", "last_ts"]
    if newest is None:
        return batches.select(*cols)
    base = snapshots.filter(F.col("upto") == newest).select(*cols)
    return base.unionByName(batches.filter(F.col("batch_id") > newest).select(*cols))


def make_partials_handler(root: str, compact_every: int = COMPACT_EVERY):
    """Store each batch's partials; every ``compact_every`` batches write a consolidated snapshot.

    Snapshots are new partitions (``upto=<batch id>``); nothing is deleted, and a
    retried batch rewrites its own partition and snapshot with the same content.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _overwrite_partition(behavior_partials(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                             f"{root}/batches", ["batch_id"])
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            spark = batch.sparkSession
            merged = _merge_partials(read_partials(spark, root, upto=batch_id))
            _overwrite_partition(merged.withColumn("upto", F.lit(batch_id).cast("bigint")),
                                 f"{root}/snapshots", ["upto"])
    return handle


def start_user_behavior_stream(events: DataFrame, root: str, checkpoint: str,
                               trigger: str = "30 seconds", compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    return stream_foreach_batch(events, make_partials_handler(root, compact_every), checkpoint, trigger=trigger,
                                query_name="user_behavior_partials")


def behavior_from_partials(partials: DataFrame) -> DataFrame:
    """The per-user summary re-aggregated from stored partials."""
    agg = partials.groupBy("user_id").agg(
        F.sum("events").alias("total_events"),
        F.count_distinct("product_id").alias("unique_products_viewed"),
        F.max("last_ts").alias("_last_ts"),
    )
    return silver.behavior_columns(agg)


def start_api_performance_stream(logs: DataFrame, output: str, checkpoint: str,
                                 trigger: str = "30 seconds") -> StreamingQuery:
    """Streaming form of ``silver.api_performance``; each batch rewrites the (small) complete result."""
    def handle(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(output)
    return stream_foreach_batch(silver.api_performance(logs), handle, checkpoint, trigger=trigger,
                                query_name="api_performance", output_mode="complete")
