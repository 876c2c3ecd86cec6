"""Streaming jobs over the stored bronze tables, drained with ``availableNow``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas
from tessera.session import new_run_dir, use_utc
from tessera.sources import read_stream_table, table_path
from tessera.streaming import stateful
from tessera.streaming.sinks import AVAILABLE_NOW, await_all

EVENT_COLUMNS = ["event_id", "user_id", "event_type", "product_id", "event_timestamp", "ingestion_timestamp"]


def _stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    use_utc(spark)
    return read_stream_table(spark, table_path(source_dir, table), schemas.BRONZE[table],
                             max_files_per_trigger=max_files)


def streaming_dedup(spark: SparkSession, source: DataFrame, run: str) -> DataFrame:
    await_all(spark, [stateful.start_dedup_stream(source, f"{run}/events", f"{run}/seen_ids",
                                                  f"{run}/checkpoint", trigger=AVAILABLE_NOW)])
    return spark.read.parquet(f"{run}/events").select(*EVENT_COLUMNS)


def streaming_user_behavior(spark: SparkSession, source: DataFrame, run: str,
                            compact_every: int = stateful.COMPACT_EVERY) -> DataFrame:
    await_all(spark, [stateful.start_user_behavior_stream(source, f"{run}/partials", f"{run}/checkpoint",
                                                          trigger=AVAILABLE_NOW, compact_every=compact_every)])
    return stateful.behavior_from_partials(stateful.read_partials(spark, f"{run}/partials"))


def streaming_api_performance(spark: SparkSession, source: DataFrame, run: str) -> DataFrame:
    await_all(spark, [stateful.start_api_performance_stream(source, f"{run}/result", f"{run}/checkpoint",
                                                            trigger=AVAILABLE_NOW)])
    return spark.read.parquet(f"{run}/result")


def run_streaming_dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the click stream, keeping the first arrival of each event id."""
    return streaming_dedup(spark, _stream(spark, source_dir, "bronze_user_events"),
                           new_run_dir(spark, "streaming_dedup_events"))


def run_streaming_user_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the per-user summary current while the click stream is streamed."""
    return streaming_user_behavior(spark, _stream(spark, source_dir, "bronze_user_events"),
                                   new_run_dir(spark, "streaming_user_behavior"))


def run_streaming_api_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the daily API summary current while the call log is streamed."""
    return streaming_api_performance(spark, _stream(spark, source_dir, "bronze_api_logs"),
                                     new_run_dir(spark, "streaming_api_performance"))
