"""Forecasts and recommendations judged by what customers did afterwards."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import predict
from tessera.plans import commerce_jobs as jobs
from tests.helpers import data_dir

AS_OF = dt.datetime(2025, 6, 24, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_demand_forecast_beats_simple_forecasts(spark, folder):
    source = data_dir(folder)
    got = {r.product_id: r.forecast_units for r in jobs.run_demand_forecast(spark, source).collect()}
    products = {r[0] for r in spark.read.parquet(f"{source}/bronze_products.parquet").select("product_id").distinct().collect()}
    assert set(got) == products - {None} and min(got.values()) >= 0

    def sold(start):
        end = start + dt.timedelta(days=7)
        rows = jobs.cleaned_events(spark, source).where(
            (F.col("event_type") == "purchase") & (F.col("event_timestamp") >= start) & (F.col("event_timestamp") < end))
        counts = {r[0]: r[1] for r in rows.groupBy("product_id").count().collect()}
        return {p: counts.get(p, 0) for p in got}

    truth, before = sold(AS_OF), sold(AS_OF - dt.timedelta(days=7))
    mean = sum(before.values()) / len(before)
    error = lambda forecast: sum((forecast(p) - n) ** 2 for p, n in truth.items())
    assert error(got.get) < min(error(before.get), error(lambda p: mean))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_beat_chance(spark, folder):
    source = data_dir(folder)
    rows = jobs.run_product_recommendations(spark, source).collect()
    events = jobs.cleaned_events(spark, source).where("product_id is not null").collect()
    products = {r[0] for r in spark.read.parquet(f"{source}/bronze_products.parquet").select("product_id").distinct().collect()} - {None}
    at = lambda r: dt.datetime.fromtimestamp(r.event_timestamp.timestamp(), dt.timezone.utc)
    owned, bought = {}, set()
    for e in events:
        if at(e) < AS_OF:
            owned.setdefault(e.user_id, set()).update([e.product_id] if e.event_type == "purchase" else [])
    for e in events:
        if at(e) >= AS_OF and e.event_type == "purchase" and e.user_id in owned and e.product_id in products - owned[e.user_id]:
            bought.add((e.user_id, e.product_id))
    offered = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        offered.setdefault(r.user_id, []).append(r)
    assert set(offered) == set(owned)
    for user, found in offered.items():
        free = products - owned[user]
        assert [r["rank"] for r in found] == list(range(1, min(10, len(free)) + 1))
        assert len({r.product_id for r in found}) == len(found) and {r.product_id for r in found} <= free
        assert all(a.score >= b.score for a, b in zip(found, found[1:]))
    hits = sum(p in {r.product_id for r in offered[u]} for u, p in bought)
    by_chance = sum(min(1, 10 / len(products - owned[u])) for u, _ in bought)
    assert hits > by_chance


def test_every_free_product_is_offered_when_few_are_left(spark):
    time = AS_OF - dt.timedelta(days=1)
    rows = [("a", p, "purchase") for p in range(1, 13) if p not in (3, 7)] + [("b", 99, "view")]
    events = spark.createDataFrame([(u, p, k, time) for u, p, k in rows],
                                   "user_id string, product_id int, event_type string, event_timestamp timestamp")
    products = spark.createDataFrame([(p, "x" if p % 2 else None) for p in range(1, 13)], "product_id int, category string")
    got = predict.recommend_products(events, products, AS_OF).collect()
    assert sorted(r.product_id for r in got if r.user_id == "a") == [3, 7]
    assert sorted(r["rank"] for r in got if r.user_id == "b") == list(range(1, 11))
