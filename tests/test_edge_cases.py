"""Threshold and NULL rules on small hand-built rows.

All ids, names and values below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators import ingest, quality, silver

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def events_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.BRONZE["bronze_user_events"])


def ev(eid, user, etype, product, ts, ing=None):
    return (eid, user, etype, product, ts, ing or ts)


def test_user_segment_boundary_and_null_products(spark):
    rows = [ev(f"e{i}", "u9", "view", None, T0) for i in range(9)]
    rows += [ev(f"f{i}", "u10", "click", str(i % 3), T0) for i in range(10)]
    rows += [ev("g", " u9", "view", "1", None)]
    got = {r["user_id"]: r for r in silver.user_behavior(events_frame(spark, rows)).collect()}
    assert got["u9"]["user_segment"] == "new" and got["u9"]["unique_products_viewed"] == 0
    assert got["u10"]["user_segment"] == "engaged" and got["u10"]["unique_products_viewed"] == 3
    assert got[" u9"]["last_activity_date"] is None  # padded id is its own user


def test_conversion_rate_not_capped_and_zero_without_views(spark):
    products = spark.createDataFrame([
        (1, "a", 10.0, "x", 4.0, 1, dt.date(2025, 6, 1), T0),
        (2, "b", 10.0, "x", 4.0, 1, dt.date(2025, 6, 1), T0),
        (2, "b2", 11.0, "x", 4.0, 1, dt.date(2025, 6, 2), T0),
    ], schemas.BRONZE["bronze_products"])
    events = events_frame(spark, [
        ev("p1", "u", "purchase", "1", T0), ev("p2", "u", "purchase", " 1.0 ", T0),
        ev("v1", "u", "view", "+2", T0), ev("p3", "u", "purchase", "2", T0), ev("p4", "u", "purchase", "2.9", T0),
        ev("x", "u", "view", "x", T0), ev("big", "u", "view", "99999999999", T0), ev("V", "u", "View", "2", T0),
    ])
    got = sorted((r["product_id"], r["product_name"], r["total_views"], r["total_purchases"], r["conversion_rate"])
                 for r in silver.product_analytics(products, events).collect())
    assert got == [(1, "a", 0, 2, 0.0), (2, "b", 1, 2, 2.0), (2, "b2", 1, 2, 2.0)]


def test_weather_bands_delay_truncation_and_minus_one(spark):
    rows = [("L1", "c", t, 1.0, d, T0, T0) for t, d in [(9.0, 2), (9.0, 3), (9.0, 3)]]
    rows += [("L2", "c", 10.0, 1.0, 1, T0, T0), ("L3", "c", 25.0, 1.0, 1, T0, T0),
             ("L4", "c", None, 1.0, 1, T0, T0), ("L5", "c", -1.0, 1.0, 5, T0, T0)]
    w = spark.createDataFrame(rows, schemas.BRONZE["bronze_weather_data"])
    got = {r["location_id"]: r for r in silver.weather_impact(w).collect()}
    assert got["L1"]["delivery_delay_hours"] == 2 and got["L1"]["impact_score"] == pytest.approx(20.0)
    assert got["L2"]["weather_category"] == "moderate"
    assert got["L3"]["weather_category"] == "hot"
    assert got["L4"]["weather_category"] == "hot" and got["L4"]["impact_score"] is None
    assert got["L5"]["impact_score"] is None


def test_api_success_rates_with_null_flags(spark):
    logs = spark.createDataFrame([("a", "svc", 10, True, T0, T0), ("b", "svc", 20, None, T0, T0)],
                                 schemas.BRONZE["bronze_api_logs"])
    plain = silver.api_performance(logs).first()
    graded = silver.api_performance_graded(logs).first()
    assert (plain["success_rate"], plain["performance_grade"], plain["error_count"]) == (1.0, "Good", 0)
    assert (graded["success_rate"], graded["performance_grade"], graded["error_count"]) == (0.5, "C", 0)


def test_price_and_rating_bands(spark):
    products = spark.createDataFrame([
        (1, "a", 50.0, "Books ", 3.5, 1, dt.date(2025, 6, 1), T0),
        (2, "b", 200.0, "books", 4.5, 1, dt.date(2025, 6, 1), T0),
        (3, "c", None, None, None, 1, dt.date(2025, 6, 1), T0),
    ], schemas.BRONZE["bronze_products"])
    got = {r["product_key"]: r for r in silver.product_performance(products).collect()}
    assert (got["1"]["price_tier"], got["1"]["quality_rating"], got["1"]["category_std"]) == ("Medium", "Good", "BOOKS ")
    assert (got["2"]["price_tier"], got["2"]["quality_rating"]) == ("High", "Excellent")
    assert (got["3"]["price_tier"], got["3"]["quality_rating"]) == ("High", "Average")


def _records(spark, topic, values, ts=T0):
    rows = [(None, None if v is None else v.encode("utf-8"), topic, 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)


def test_decoder_keeps_one_row_per_record(spark):
    values = ['{"event_id": "e1", "user_id": 7, "event_type": "view", "product_id": "3", '
              '"event_timestamp": "2025-06-01T10:00:00.250", "schema_version": 2}',
              'not json', None, '[{"event_id": "e2"}]', '{"event_id": "e3", "event_timestamp": "n/a"}',
              '{"event_id": "e4", "event_timestamp": "2025-06-01 10:00"}']
    got = ingest.ingest_user_events(_records(spark, "user-events", values), T0).collect()
    assert len(got) == 6
    first = got[0]
    assert first["user_id"] == "7"
    assert first["event_timestamp"] == dt.datetime(2025, 6, 1, 10, 0, 0, 250000)
    assert all(r["event_id"] is None for r in got[1:4])
    assert got[4]["event_timestamp"] is None and got[5]["event_timestamp"] is None


def test_weather_decoder_field_level_nulls(spark):
    values = ['{"location_id": "L", "temperature": 3, "data_delay_hours": "n/a", "wind_speed": 1.5}']
    r = ingest.ingest_weather(_records(spark, "weather-data", values), T0).first()
    assert (r["temperature"], r["data_delay_hours"], r["wind_speed"]) == (3.0, None, 1.5)


def _session_records(spark, delays_seconds, event_text=None):
    values = []
    arrival = dt.datetime(2025, 6, 10, 0, 0, 0)
    rows = []
    for i, d in enumerate(delays_seconds):
        t = (arrival - dt.timedelta(seconds=d)).strftime("%Y-%m-%d %H:%M:%S")
        values.append(f'{{"event_id": "e{i}", "user_id": "u", "event_timestamp": "{event_text or t}", '
                      f'"value": 1.0, "session_id": "s"}}')
    for i, v in enumerate(values):
        rows.append((None, v.encode(), "late_events", 0, i, arrival, 0))
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)


def test_population_empty_and_missing_tables(spark):
    empty = spark.createDataFrame([], "a int")

    def missing():
        raise RuntimeError("no such table")

    pop = quality.table_population(spark, [("t_empty", "silver", lambda: empty), ("t_missing", "gold", missing)])
    got = {r["table_name"]: r for r in pop.collect()}
    assert (got["t_empty"]["passed"], got["t_empty"]["critical"], got["t_empty"]["row_count"]) == (False, False, 0)
    assert (got["t_missing"]["passed"], got["t_missing"]["critical"]) == (False, True)
    results = pop.select(F.col("table_name").alias("dataset"), "layer", "passed", "critical")
    assert quality.quality_summary(results).first()["status"] == "FAILED"
    ok = results.filter("not critical")
    assert quality.quality_summary(ok).first()["status"] == "WARNING"


def test_expectation_suite_threshold(spark):
    four = spark.createDataFrame([(None, 5, "new")], "user_id string, total_events bigint, user_segment string")
    three = spark.createDataFrame([(None, 0, "new")], "user_id string, total_events bigint, user_segment string")
    suite = lambda df: {r["expectation"]: r for r in quality.validate_expectations(df).collect()}["suite"]
    assert suite(four)["passed"] and suite(four)["unexpected_count"] == 1
    assert not suite(three)["passed"] and suite(three)["unexpected_count"] == 2


def test_trailing_newline_is_not_a_time_or_number(spark):
    from tessera.functions import int_key, parse_loose_time, parse_strict_time
    df = spark.createDataFrame([("2025-06-01 10:00:00\n", "12\n", "7 ")], "t string, k string, j string")
    r = df.select(parse_loose_time("t").alias("a"), parse_strict_time("t").alias("b"),
                  int_key("k").alias("c"), int_key("j").alias("d")).first()
    assert (r["a"], r["b"], r["c"], r["d"]) == (None, None, 12, 7)
