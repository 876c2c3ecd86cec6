"""The multi-partition paths: global numbering across sorted partitions, sessions across slices."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_number
from tessera.operators.sessions import user_sessions


def test_global_row_number_matches_single_window(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 200_000).select(
            F.col("id"), (F.xxhash64("id") % 1000).alias("k"), (F.col("id") % 7).alias("hot"))
        order = [F.col("hot").desc(), F.col("k").asc(), F.col("id").asc()]
        got = global_row_number(df.repartition(16), order, "rn")
        assert got.rdd.getNumPartitions() > 1
        want = df.withColumn("want", F.row_number().over(Window.orderBy(*order)))
        joined = got.join(want, "id")
        assert joined.count() == 200_000
        assert joined.filter(F.col("rn") != F.col("want")).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_sessions_cross_hour_slices(spark):
    base = dt.datetime(2025, 6, 1, 9, 40, 0)
    times = [base, base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=60),   # chained, 10:40 crosses 10:00
             base + dt.timedelta(minutes=90, seconds=1),                               # gap 30m01s: new session
             base + dt.timedelta(hours=5)]                                             # later, alone
    rows = [("evt", "u1", "view" if i % 2 == 0 else "click", "1", t, t) for i, t in enumerate(times)]
    rows += [("evt", "u2", "view", "1", base, base), ("evt", None, "view", "1", base, base)]
    events = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, product_id string, "
                                         "event_timestamp timestamp, ingestion_timestamp timestamp")
    got = sorted((r["user_id"], r["session_start"], r["event_count"], r["page_views"], r["duration_minutes"])
                 for r in user_sessions(events).collect())
    assert got == [
        ("u1", base, 3, 2, 60.0),
        ("u1", base + dt.timedelta(minutes=90, seconds=1), 1, 0, 0.0),
        ("u1", base + dt.timedelta(hours=5), 1, 1, 0.0),
        ("u2", base, 1, 1, 0.0),
    ]
