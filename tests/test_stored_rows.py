"""Stored rows survive: table creation, conversion, retention, strict decoding and isolated stream failures."""

import datetime as dt

import pytest
from tessera.catalog import Lakehouse
from tessera.operators import tables
from tessera.operators.ingest import ingest_user_posts, ingest_weather
from tessera.plans import table_jobs


def test_creating_tables_keeps_rows(spark, tiny):
    table_jobs.run_create_layer_tables(spark, tiny).collect()
    lakehouse = Lakehouse(spark)
    posts = lakehouse.table("bronze_user_posts")
    before = posts.count()
    posts.limit(1).write.insertInto(lakehouse.name("bronze_user_posts"))
    table_jobs.run_create_layer_tables(spark, tiny).collect()
    spark.catalog.refreshTable(lakehouse.name("bronze_user_posts"))
    assert lakehouse.table("bronze_user_posts").count() == before + 1


def test_databases_have_folders_of_their_own(spark):
    one, two = Lakehouse(spark, "folder_one"), Lakehouse(spark, "folder_two")
    one.replace(spark.range(3), "numbers")
    two.replace(spark.range(5), "numbers")
    assert (one.table("numbers").count(), two.table("numbers").count()) == (3, 5)


@pytest.mark.parametrize("layer,edge", [("silver", dt.date(2022, 2, 28)), ("gold", dt.date(2017, 2, 28))])
def test_retention_keeps_calendar_years_and_undated_rows(spark, layer, edge):
    days = [edge, edge - dt.timedelta(days=1), None, dt.date(2024, 1, 1)]
    rows = spark.createDataFrame([(d,) for d in days], "day date")
    kept = tables.apply_retention(rows, dt.datetime(2024, 2, 29, tzinfo=dt.timezone.utc), layer, "day")
    assert {r.day for r in kept.collect()} == {edge, None, dt.date(2024, 1, 1)}


def test_decoding_rejects_what_is_not_json(spark):
    # Made-up messages: single quotes, and a word where a number belongs.
    values = ["{'title':'t'}", '{"title":"fine"}']
    records = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    assert [r.title for r in ingest_user_posts(records).collect()] == [None, "fine"]
    records = spark.createDataFrame([(b'{"location_id":"a","temperature":"NaN"}',)], "value binary")
    assert ingest_weather(records).first().temperature is None
