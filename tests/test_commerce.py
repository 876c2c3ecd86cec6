"""Cleaning, sales, cohorts, scores and funnels against their DuckDB cross-check SQL and on rows made for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.catalog import Lakehouse
from tessera.operators import cleaning, commerce
from tessera.plans import commerce_jobs as jobs
from tests.helpers import assert_same

CASES = [
    (jobs.run_clean_events, cleaning.CLEAN_EVENTS_SQL),
    (jobs.run_clean_bronze, cleaning.CLEAN_BRONZE_SQL),
    (jobs.run_category_sales, commerce.CATEGORY_SALES_SQL),
    (jobs.run_customer_cohorts, commerce.CUSTOMER_COHORTS_SQL),
    (jobs.run_declining_customers, commerce.DECLINING_CUSTOMERS_SQL),
    (jobs.run_customer_segments, commerce.CUSTOMER_SEGMENTS_SQL),
    (jobs.run_purchase_funnel, commerce.PURCHASE_FUNNEL_SQL),
]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert assert_same(job(spark, source), source, sql) > 0


def test_quarantine_holds_every_invalid_row_unchanged(spark, odd):
    jobs.run_clean_bronze(spark, odd).collect()
    lakehouse = Lakehouse(spark, "clean_bronze")
    for name, rule in cleaning.RULES.items():
        source = spark.read.parquet(f"{odd}/{name}.parquet")
        held = lakehouse.table(name.replace("bronze_", "quarantine_"))
        assert held.where("reason is null").isEmpty()
        assert held.drop("reason").exceptAll(source).isEmpty()
        rest = source.exceptAll(held.drop("reason"))
        assert cleaning.quarantined(rest, rule).isEmpty()


def at(hour, day=2):
    return dt.datetime(2025, 6, day, hour, tzinfo=dt.timezone.utc)


def test_event_texts_are_standardized(spark):
    rows = [(" e1\t", "\n7 ", " ViEw", " +12.9 ", at(1), at(2)), ("e1", "7", "view", "13", at(1), at(1)),
            ("e2", "7", "clicK", "1", at(1), at(1)), ("e3", " ", "view", "1", at(1), at(1)),
            ("e4", "7", "view", "99999999999", at(1), at(1))]
    events = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, product_id string, "
                                         "event_timestamp timestamp, ingestion_timestamp timestamp")
    got = {r.event_id: (r.user_id, r.event_type, r.product_id) for r in cleaning.clean_events(events).collect()}
    assert got == {"e1": ("7", "view", 12), "e4": ("7", "view", None)}
    reasons = {r.event_id: r.reason for r in cleaning.quarantined(events, cleaning.RULES["bronze_user_events"]).collect()}
    assert reasons == {"e2": "event_type is unknown", "e3": "user_id is missing"}


def test_purchases_take_the_price_of_their_time(spark):
    products = spark.createDataFrame(
        [(1, 10.0, "a", at(5)), (1, 20.0, "b", at(9)), (1, 15.0, "c", at(9)), (1, -1.0, "d", at(10)), (1, float("nan"), "e", at(10))],
        "product_id int, price double, category string, ingestion_timestamp timestamp")
    hours = {"before": 1, "first": 5, "second": 9, "last": 20}
    events = spark.createDataFrame([(k, "u", 1, "purchase", at(h)) for k, h in hours.items()] + [("none", "u", 2, "purchase", at(1))],
                                   "event_id string, user_id string, product_id int, event_type string, event_timestamp timestamp")
    got = {r.event_id: r.price for r in commerce.priced_purchases(events, products).collect()}
    assert got == {"before": 10.0, "first": 10.0, "second": 20.0, "last": 20.0, "none": None}


def test_prices_copied_for_every_salt_are_not_sent_whole_to_every_task(spark, tiny):
    events = cleaning.clean_events(spark.read.parquet(f"{tiny}/bronze_user_events.parquet"))
    purchases = commerce.priced_purchases(events, spark.read.parquet(f"{tiny}/bronze_products.parquet"))
    assert purchases.count() > 0
    plan = purchases._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_funnel_follows_the_order_of_events(spark):
    journeys = {"a": "vcp", "b": "cvp", "c": "cvcp", "d": "pvc", "e": "cp", "f": "cvpc"}
    kinds = {"v": "view", "c": "click", "p": "purchase"}
    rows = [(f"{u}{i}", u, 1, kinds[k], at(i)) for u, path in journeys.items() for i, k in enumerate(path)]
    events = spark.createDataFrame(rows, "event_id string, user_id string, product_id int, event_type string, event_timestamp timestamp")
    products = spark.createDataFrame([(1, " toys ")], "product_id int, category string")
    r = commerce.purchase_funnel(events, products).first()
    assert (r.category, r.viewed, r.clicked, r.purchased) == ("TOYS", 5, 4, 2)


def test_decline_is_measured_against_the_weeks_since_the_first_active_one(spark):
    # Events per customer and day of June; the last week before July starts on the 24th.
    days = {"fell": [10] * 4 + [17] * 4 + [24] * 2, "steady": [10] * 4 + [17] * 4 + [24] * 3, "gone": [17], "new": [24],
            "before": [2] * 9 + [17] * 2 + [30] * 2}
    events = spark.createDataFrame([(u, at(12, d)) for u, all_days in days.items() for d in all_days],
                                   "user_id string, event_timestamp timestamp")
    got = {r.user_id: (r.recent_events, r.usual_events, r.change) for r in commerce.declining_customers(events, "2025-07-01").collect()}
    assert got == {"fell": (2, 4.0, -0.5), "gone": (0, 1.0, -1.0)}


def test_empty_click_stream(spark, tiny):
    events = cleaning.clean_events(spark.read.parquet(f"{tiny}/bronze_user_events.parquet").where(F.lit(False)))
    products = spark.read.parquet(f"{tiny}/bronze_products.parquet")
    purchases = commerce.priced_purchases(events, products)
    assert commerce.customer_segments(purchases, "2025-07-01").isEmpty()
    assert commerce.category_sales(purchases).isEmpty()
    assert commerce.customer_cohorts(events).isEmpty()
    assert commerce.declining_customers(events, "2025-07-01").isEmpty()
