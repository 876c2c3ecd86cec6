"""The scheduled data-quality job and each check on its own.

The population checks look at the four bronze inputs and at the silver and gold
tables that the batch refresh writes from them, so the jobs that need those
tables run the refresh first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.catalog import Lakehouse
from tessera.operators import quality, silver
from tessera.plans import medallion
from tessera.plans.common import load, utc_datetime
from tessera.session import new_run_dir
from tessera.sources import read_table, table_path

AS_OF = "2025-07-01 00:00:00"
POPULATION_BRONZE = ("bronze_user_events", "bronze_products", "bronze_weather_data", "bronze_api_logs")


def _refreshed(spark: SparkSession, source_dir: str) -> Lakehouse:
    lakehouse = Lakehouse(spark)
    medallion.medallion_refresh(medallion.bronze_frames(spark, source_dir), lakehouse,
                                utc_datetime(medallion.RUN_TIME))
    return lakehouse


def _population(spark: SparkSession, source_dir: str, lakehouse: Lakehouse) -> DataFrame:
    tables = [(t, "bronze", lambda t=t: read_table(spark, table_path(source_dir, t))) for t in POPULATION_BRONZE]
    tables += [(t, "silver", lambda t=t: lakehouse.table(t)) for t in schemas.SILVER_TABLES]
    tables += [(t, "gold", lambda t=t: lakehouse.table(t)) for t in schemas.GOLD_TABLES]
    return quality.table_population(spark, tables)


def check_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 19 check results of one quality run: ``dataset, layer, passed, critical``."""
    lakehouse = _refreshed(spark, source_dir)
    population = _population(spark, source_dir, lakehouse).select(
        F.col("table_name").alias("dataset"), "layer", "passed", "critical")
    behavior = lakehouse.table("silver_user_behavior")
    rules = quality.check_user_behavior(behavior).unionByName(
        quality.check_product_analytics(lakehouse.table("silver_product_analytics")))
    rules = rules.select(F.col("rule_name").alias("dataset"), F.lit("silver").alias("layer"), "passed",
                         F.lit(False).alias("critical"))
    suite = quality.validate_expectations(behavior).filter(F.col("expectation") == "suite").select(
        F.lit("great_expectations_validation").alias("dataset"), F.lit("validation").alias("layer"),
        "passed", F.lit(False).alias("critical"))
    return population.unionByName(rules).unionByName(suite)


def run_quality_check_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks, an audit row per check appended to the audit log, and the run summary.

    The job never fails because checks fail; only an error in the job itself stops it.
    """
    results = check_results(spark, source_dir).checkpoint(eager=True)
    audit_dir = new_run_dir(spark, "quality_audit_log")
    load(spark, source_dir, "quality_audit_log").write.mode("append").parquet(audit_dir)
    quality.audit_records(results, utc_datetime(AS_OF)).write.mode("append").parquet(audit_dir)
    quality.quality_summary(results.filter(F.col("layer") != "validation")).write.mode("overwrite").parquet(
        audit_dir + "_summary")
    return results


def run_check_tables_populated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the refresh, then check that every bronze, silver and gold table holds rows."""
    return _population(spark, source_dir, _refreshed(spark, source_dir))


def run_check_user_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule checks on the user summary: no NULL user ids, no non-positive counts."""
    return quality.check_user_behavior(silver.user_behavior(load(spark, source_dir, "bronze_user_events")))


def run_check_product_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule checks on product analytics: rate within [0, 1], views not below purchases."""
    return quality.check_product_analytics(medallion.run_product_analytics(spark, source_dir))


def run_validate_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expectation suite on the user summary; passes at 70 percent of expectations."""
    return quality.validate_expectations(silver.user_behavior(load(spark, source_dir, "bronze_user_events")))


def run_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of a quality run: checks, passes, failures, critical failures, status."""
    results = check_results(spark, source_dir)
    return quality.quality_summary(results.filter(F.col("layer") != "validation"))


def run_audit_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """This run's audit rows, appended after the earlier rows of the audit log."""
    rows = quality.audit_records(check_results(spark, source_dir), utc_datetime(AS_OF))
    audit_dir = new_run_dir(spark, "quality_audit_log")
    load(spark, source_dir, "quality_audit_log").write.mode("append").parquet(audit_dir)
    rows.write.mode("append").parquet(audit_dir)
    return rows


def run_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks performed and passed per layer, from the audit trail."""
    return quality.audit_report(load(spark, source_dir, "quality_audit_log"))


def run_check_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bronze table's columns and types against its declared schema."""
    actual = {name: load(spark, source_dir, name).schema for name in schemas.BRONZE}
    return quality.check_schema(spark, actual, schemas.BRONZE)


def run_check_event_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of click-stream rows meeting each format rule, against a 99.9 percent target."""
    return quality.check_event_formats(load(spark, source_dir, "bronze_user_events"))


def run_check_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL share per click-stream column against its limit, plus an overall share."""
    return quality.check_completeness(load(spark, source_dir, "bronze_user_events"))


def run_check_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingestion delay of the click stream: mean, maximum, late share and future events."""
    return quality.check_timeliness(load(spark, source_dir, "bronze_user_events"))


def run_check_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate keys and exact duplicate rows per bronze table."""
    return quality.check_duplicates({
        "bronze_user_events": (load(spark, source_dir, "bronze_user_events"), ["event_id"]),
        "bronze_api_logs": (load(spark, source_dir, "bronze_api_logs"), ["log_id"]),
        "bronze_user_posts": (load(spark, source_dir, "bronze_user_posts"), ["post_id"]),
        "bronze_products": (load(spark, source_dir, "bronze_products"), ["product_id", "ingestion_timestamp"]),
    })


def run_check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan product ids in the click stream and orphan post authors."""
    return quality.check_references(load(spark, source_dir, "bronze_user_events"),
                                    load(spark, source_dir, "bronze_products"),
                                    load(spark, source_dir, "bronze_user_posts"))


def run_reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts and totals compared between bronze, silver and gold results."""
    events = load(spark, source_dir, "bronze_user_events")
    logs = load(spark, source_dir, "bronze_api_logs")
    products = load(spark, source_dir, "bronze_products")
    behavior = silver.user_behavior(events)
    rows = F.count(F.lit(1))
    return quality.reconcile([
        ("user_events_to_user_behavior", events, rows, behavior, F.sum("total_events")),
        ("api_logs_to_api_performance", logs, rows, silver.api_performance(logs), F.sum("total_calls")),
        ("products_to_product_analytics", products, rows, silver.product_analytics(products, events), rows),
        ("user_behavior_to_customer_analytics", behavior, rows,
         medallion.gold.customer_analytics(behavior, medallion.CUSTOMER_AS_OF), rows),
    ])


def run_profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, NULLs, distinct values and numeric range of the API call log."""
    return quality.profile_columns(load(spark, source_dir, "bronze_api_logs"), ["response_time_ms"])


def run_flag_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """API calls more than three standard deviations from their source's mean latency."""
    return quality.flag_outliers(load(spark, source_dir, "bronze_api_logs"))
