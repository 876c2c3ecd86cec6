"""Streaming jobs: the result equals the batch result whatever the batch cuts, and restarts add nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators import silver
from tessera.plans import stream_jobs
from tessera.sources import read_stream_table
from tests.helpers import assert_rows_close, spark_rows

FIRST_ARRIVAL_SQL_ORDER = ["ingestion_timestamp", "event_timestamp", "user_id", "event_type", "product_id"]


def _split_copy(spark, source, table, parts):
    """The table rewritten as ``parts`` files, read back as a stream of one file per batch."""
    folder = tempfile.mkdtemp(prefix=f"{table}-")
    df = spark.read.parquet(f"{source}/{table}.parquet")
    df.repartitionByRange(parts, "ingestion_timestamp").write.mode("overwrite").parquet(f"{folder}/data")
    # The file source takes files in modification-time order: make that the arrival order.
    names = sorted(n for n in os.listdir(f"{folder}/data") if n.endswith(".parquet"))
    for i, name in enumerate(names):
        os.utime(f"{folder}/data/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    return read_stream_table(spark, f"{folder}/data", schemas.BRONZE[table], max_files_per_trigger=1), df


def _same(a, b):
    assert_rows_close(spark_rows(a), spark_rows(b))


@pytest.mark.parametrize("parts", [1, 4])
def test_streaming_user_behavior_equals_batch(spark, odd, parts):
    stream, batch = _split_copy(spark, odd, "bronze_user_events", parts)
    run = tempfile.mkdtemp(prefix="ub-")
    _same(stream_jobs.streaming_user_behavior(spark, stream, run), silver.user_behavior(batch))
    # A restart on the same checkpoint finds nothing new and changes nothing.
    _same(stream_jobs.streaming_user_behavior(spark, stream, run), silver.user_behavior(batch))


def test_streaming_user_behavior_with_snapshots(spark, odd):
    stream, batch = _split_copy(spark, odd, "bronze_user_events", 5)
    run = tempfile.mkdtemp(prefix="ub-snap-")
    got = stream_jobs.streaming_user_behavior(spark, stream, run, compact_every=2)
    assert os.path.isdir(f"{run}/partials/snapshots/upto=4")
    _same(got, silver.user_behavior(batch))


@pytest.mark.parametrize("parts", [1, 4])
def test_streaming_api_performance_equals_batch(spark, odd, parts):
    stream, batch = _split_copy(spark, odd, "bronze_api_logs", parts)
    run = tempfile.mkdtemp(prefix="api-")
    _same(stream_jobs.streaming_api_performance(spark, stream, run), silver.api_performance(batch))


@pytest.mark.parametrize("parts", [1, 4])
def test_streaming_dedup_keeps_first_arrival(spark, odd, parts):
    stream, batch = _split_copy(spark, odd, "bronze_user_events", parts)
    run = tempfile.mkdtemp(prefix="dedup-")
    got = stream_jobs.streaming_dedup(spark, stream, run)
    first = batch.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min(F.struct(*FIRST_ARRIVAL_SQL_ORDER)).alias("w")).select(
        "event_id", "w.user_id", "w.event_type", "w.product_id", "w.event_timestamp", "w.ingestion_timestamp")
    # Every first arrival is kept; any other kept row came more than 48 hours after its id's first row.
    assert first.exceptAll(got).count() == 0
    extra = got.exceptAll(first).alias("x").join(
        first.select("event_id", F.col("ingestion_timestamp").alias("first_at")), "event_id")
    assert extra.filter(F.col("ingestion_timestamp") <= F.col("first_at") + F.expr("INTERVAL 48 HOURS")).count() == 0
    assert set(got.columns) == set(first.columns)
    again = stream_jobs.streaming_dedup(spark, stream, run)
    assert again.count() == got.count()
