"""Catalog tables: replace and append by name, partition overwrite, preview, schema evolution."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.catalog import Lakehouse, conform, overwrite_partitions, preview_table
from tessera.operators.tables import EVOLVED_EVENTS, evolve_schema
from tessera.schemas import ddl


def test_replace_and_append_by_name(spark, tmp_path):
    lake = Lakehouse(spark, database="catalog_test", root=str(tmp_path / "lake"))
    schema = ddl("id bigint, name string, score double")
    lake.replace(spark.createDataFrame([(1, "a", 1.0)], "id bigint, name string, score double"), "t", schema)
    lake.replace(spark.createDataFrame([(2, "b", 2.0)], "id bigint, name string, score double"), "t", schema)
    assert [tuple(r) for r in lake.table("t").collect()] == [(2, "b", 2.0)]
    # Columns in another order, one missing: appended by name, the missing one NULL.
    lake.append(spark.createDataFrame([("c", 3)], "name string, id int"), "t")
    got = sorted(tuple(r) for r in lake.table("t").collect())
    assert got == [(2, "b", 2.0), (3, "c", None)]


def test_stamp_is_added(spark, tmp_path):
    lake = Lakehouse(spark, database="catalog_test", root=str(tmp_path / "lake"))
    when = dt.datetime(2025, 7, 15, tzinfo=dt.timezone.utc)
    lake.replace(spark.createDataFrame([(1,)], "id bigint"), "s", stamp=when)
    r = lake.table("s").first()
    assert r["ingestion_timestamp"] is not None


def test_overwrite_partitions_keeps_other_partitions(spark, tmp_path):
    path = str(tmp_path / "p")
    overwrite_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "v int, d string"), path, ["d"])
    overwrite_partitions(spark.createDataFrame([(3, "b")], "v int, d string"), path, ["d"])
    got = sorted((r["d"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1), ("b", 3)]


def test_preview_is_repeatable_with_an_order(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    assert [r["id"] for r in preview_table(df, 3, ["k", "id"]).collect()] == [0, 7, 14]


def test_conform_casts_and_fills(spark):
    df = spark.createDataFrame([("5", "x")], "a string, extra string")
    out = conform(df, ddl("a int, b string"))
    assert out.columns == ["a", "b"] and tuple(out.first()) == (5, None)


def test_old_and_new_shapes_conform_to_the_evolved_schema(spark):
    t = dt.datetime(2025, 6, 1, 10)
    old = spark.createDataFrame([("e1", "u", "view", " 12.0", t, t)],
                                "event_id string, user_id string, event_type string, product_id string, "
                                "event_timestamp timestamp, ingestion_timestamp timestamp")
    new = spark.createDataFrame([("e2", 7, t, "u", "click", t, "app")],
                                "event_id string, product_id int, event_time timestamp, user_id string, "
                                "event_type string, ingestion_timestamp timestamp, source_system string")
    both = evolve_schema(old).unionByName(evolve_schema(new))
    assert both.schema == EVOLVED_EVENTS
    got = sorted((r["event_id"], r["product_id"], r["source_system"]) for r in both.collect())
    assert got == [("e1", 12, None), ("e2", 7, "app")]
