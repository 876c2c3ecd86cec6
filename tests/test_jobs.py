"""Jobs without cross-check SQL: approximate counts, global ranks, the batch refresh, the quality run, KPIs."""

import datetime as dt

import pytest

from tessera import schemas
from tessera.catalog import Lakehouse
from tessera.plans import medallion, quality_jobs
from tests.helpers import duckdb_rows, normalize, spark_rows


def test_approx_daily_active_users_within_five_percent(spark, odd):
    got = {r["event_date"]: r["active_users"] for r in medallion.run_approx_daily_active_users(spark, odd).collect()}
    _, rows = duckdb_rows(odd, "select cast(timezone('UTC', event_timestamp) as date), count(distinct user_id) "
                               "from bronze_user_events where event_timestamp is not null group by 1")
    exact = dict(rows)
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_user_behavior_within_ten_percent(spark, odd):
    approx = {r["user_id"]: r for r in medallion.run_approx_user_behavior(spark, odd).collect()}
    exact = {r["user_id"]: r for r in medallion.run_user_behavior(spark, odd).collect()}
    assert set(approx) == set(exact)
    for user, e in exact.items():
        a = approx[user]
        assert (a["total_events"], a["last_activity_date"], a["user_segment"]) == \
            (e["total_events"], e["last_activity_date"], e["user_segment"])
        n = e["unique_products_viewed"]
        assert (a["unique_products_viewed"] == 0) if n == 0 else abs(a["unique_products_viewed"] - n) <= 0.1 * n


def _key(values):
    return tuple((v is None, v) for v in values)


def test_medallion_refresh_counts_and_rerun(spark, tiny):
    first = {r["table_name"]: r["row_count"] for r in medallion.run_medallion_refresh(spark, tiny).collect()}
    assert list(first) == schemas.SILVER_TABLES + schemas.GOLD_TABLES
    expected = {
        "silver_user_behavior": medallion.run_user_behavior(spark, tiny).count(),
        "silver_product_analytics": medallion.run_product_analytics(spark, tiny).count(),
        "silver_weather_impact": medallion.run_weather_impact(spark, tiny).count(),
        "silver_api_performance": medallion.run_api_performance(spark, tiny).count(),
        "silver_product_performance": medallion.run_product_performance(spark, tiny).count(),
        "gold_customer_analytics": medallion.run_customer_analytics(spark, tiny).count(),
        "gold_daily_summary": medallion.run_daily_summary(spark, tiny).count(),
        "gold_product_performance": medallion.run_product_analytics(spark, tiny).count(),
        "gold_executive_dashboard": 1,
        "gold_weather_correlation": medallion.run_weather_impact(spark, tiny).count(),
    }
    assert first == expected
    lakehouse = Lakehouse(spark)
    before = normalize(spark_rows(lakehouse.table("silver_user_behavior")))
    again = {r["table_name"]: r["row_count"] for r in medallion.run_medallion_refresh(spark, tiny).collect()}
    assert again == first
    assert normalize(spark_rows(lakehouse.table("silver_user_behavior"))) == before
    stamps = lakehouse.table("gold_daily_summary").select("ingestion_timestamp").distinct().collect()
    assert len(stamps) == 1


def test_quality_run_results_and_audit(spark, tiny):
    results = {r["dataset"]: r for r in quality_jobs.run_quality_check_run(spark, tiny).collect()}
    assert len(results) == 19
    assert results["great_expectations_validation"]["layer"] == "validation"
    assert all(not r["critical"] for r in results.values())
    audit = quality_jobs.run_audit_records(spark, tiny).collect()
    assert len(audit) == 19
    assert {r["operation"] for r in audit} == {"data_quality_validation"}
    summary = quality_jobs.run_quality_summary(spark, tiny).first()
    assert summary["total_checks"] == 18
    assert summary["passed_checks"] == sum(1 for d, r in results.items()
                                           if r["passed"] and d != "great_expectations_validation")


def test_schema_check_reports_drift(spark):
    declared = {"t": schemas.BRONZE["bronze_user_posts"]}
    from tessera.operators import quality
    drifted = spark.createDataFrame([], "post_id string, title string, created_timestamp timestamp, extra int")
    r = quality.check_schema(spark, {"t": drifted.schema}, declared).first()
    assert (r["missing_columns"], r["extra_columns"], r["type_mismatches"], r["passed"]) == (2, 1, 1, False)
