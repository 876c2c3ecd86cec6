"""The batch refresh: bronze -> silver -> gold, and each summary on its own.

Every silver and gold table is replaced on each run (never appended), so a
rerun over the same bronze tables leaves the same tables. Tables are written in
a fixed order and the first failure stops the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.catalog import Lakehouse
from tessera.operators import gold, silver
from tessera.plans.common import load, utc_datetime

BRONZE_INPUTS = ("bronze_user_events", "bronze_products", "bronze_weather_data", "bronze_api_logs")
CUSTOMER_AS_OF = "2025-07-15"
DASHBOARD_AS_OF = "2025-07-01"
RUN_TIME = "2025-07-15 00:00:00"


def bronze_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: load(spark, source_dir, name) for name in BRONZE_INPUTS}


def silver_frames(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five silver results, in write order."""
    events = bronze["bronze_user_events"]
    products = bronze["bronze_products"]
    return {
        "silver_user_behavior": silver.user_behavior(events),
        "silver_product_analytics": silver.product_analytics(products, events),
        "silver_weather_impact": silver.weather_impact(bronze["bronze_weather_data"]),
        "silver_api_performance": silver.api_performance(bronze["bronze_api_logs"]),
        "silver_product_performance": silver.product_performance(products),
    }


def gold_frames(spark: SparkSession, silver_tables: dict[str, DataFrame],
                customer_as_of: str = CUSTOMER_AS_OF, dashboard_as_of: str = DASHBOARD_AS_OF,
                stored=None) -> dict[str, object]:
    """The five gold marts from silver tables, in write order.

    The dashboard is built lazily from ``stored(name)`` (the gold tables already
    written in this run) when given, so the daily summary and customer mart are
    not computed twice.
    """
    customers = gold.customer_analytics(silver_tables["silver_user_behavior"], customer_as_of)
    daily = gold.daily_summary(silver_tables["silver_api_performance"], silver_tables["silver_weather_impact"])
    ratings = silver_tables["silver_product_analytics"].select(F.col("avg_rating").alias("rating_score"))

    def dashboard() -> DataFrame:
        d = stored("gold_daily_summary") if stored else daily
        c = stored("gold_customer_analytics") if stored else customers
        return gold.executive_dashboard(spark, dashboard_as_of, daily=d, customers=c, products=ratings)

    return {
        "gold_customer_analytics": customers,
        "gold_daily_summary": daily,
        "gold_product_performance": gold.product_ranking(silver_tables["silver_product_analytics"]),
        "gold_executive_dashboard": dashboard,
        "gold_weather_correlation": gold.weather_correlation(silver_tables["silver_weather_impact"]),
    }


def bronze_to_silver(bronze: dict[str, DataFrame], lakehouse: Lakehouse, run_time: dt.datetime) -> DataFrame:
    """Write the five silver tables (replacing them) and report their row counts."""
    written = []
    for name, df in silver_frames(bronze).items():
        lakehouse.replace(df, name, schemas.SILVER[name], stamp=run_time)
        written.append(name)
    return lakehouse.row_counts(written)


def silver_to_gold(lakehouse: Lakehouse, run_time: dt.datetime, customer_as_of: str = CUSTOMER_AS_OF,
                   dashboard_as_of: str = DASHBOARD_AS_OF) -> DataFrame:
    """Read the silver tables, write the five gold marts (replacing them), report row counts."""
    silver_tables = {name: lakehouse.table(name) for name in schemas.SILVER_TABLES}
    written = []
    marts = gold_frames(lakehouse.spark, silver_tables, customer_as_of, dashboard_as_of, stored=lakehouse.table)
    for name, df in marts.items():
        lakehouse.replace(df() if callable(df) else df, name, schemas.GOLD[name], stamp=run_time)
        written.append(name)
    return lakehouse.row_counts(written)


def medallion_refresh(bronze: dict[str, DataFrame], lakehouse: Lakehouse, run_time: dt.datetime,
                      customer_as_of: str = CUSTOMER_AS_OF, dashboard_as_of: str = DASHBOARD_AS_OF) -> DataFrame:
    """bronze_to_silver, then silver_to_gold; gold starts only after all silver tables exist."""
    s = bronze_to_silver(bronze, lakehouse, run_time)
    g = silver_to_gold(lakehouse, run_time, customer_as_of, dashboard_as_of)
    return s.unionByName(g)


# ---- runnable jobs -------------------------------------------------------------------------

def run_user_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user event count, distinct products, last active date and segment from the click stream."""
    return silver.user_behavior(load(spark, source_dir, "bronze_user_events"))


def run_approx_user_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-user summary with a sketch-based distinct product count, for very large streams."""
    return silver.approx_user_behavior(load(spark, source_dir, "bronze_user_events"))


def run_approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active users per event date, merged from sketches."""
    return silver.approx_daily_active_users(load(spark, source_dir, "bronze_user_events"))


def run_product_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views, purchases and conversion rate for every product snapshot row."""
    return silver.product_analytics(load(spark, source_dir, "bronze_products"),
                                    load(spark, source_dir, "bronze_user_events"))


def run_weather_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather summary per delivery location with temperature band and impact score."""
    return silver.weather_impact(load(spark, source_dir, "bronze_weather_data"))


def run_api_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily calls, latency, success rate, errors and a Good/Poor grade per API source."""
    return silver.api_performance(load(spark, source_dir, "bronze_api_logs"))


def run_api_performance_graded(spark: SparkSession, source_dir: str) -> DataFrame:
    """The graded API summary, written to silver_api_performance unless the log is empty."""
    logs = load(spark, source_dir, "bronze_api_logs")
    result = silver.api_performance_graded(logs)
    if not logs.isEmpty():
        Lakehouse(spark).replace(result, "silver_api_performance", schemas.SILVER["silver_api_performance"],
                                 stamp=utc_datetime(RUN_TIME))
    return result


def run_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Popularity, last update, price tier and rating band per product snapshot group."""
    return silver.product_performance(load(spark, source_dir, "bronze_products"))


def run_customer_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer tier and churn risk per user, with placeholder order values."""
    return gold.customer_analytics(run_user_behavior(spark, source_dir), CUSTOMER_AS_OF)


def run_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily business summary from API call volume and weather impact."""
    return gold.daily_summary(run_api_performance(spark, source_dir), run_weather_impact(spark, source_dir))


def run_product_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global rank of product rows by views and by conversion rate, with a recommended action."""
    return gold.product_ranking(run_product_analytics(spark, source_dir))


def run_weather_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather mart: band, impact percentage and optimal-weather score per location and day."""
    return gold.weather_correlation(run_weather_impact(spark, source_dir))


def run_executive_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI row computed from the bronze tables directly (all KPIs data-driven)."""
    events = load(spark, source_dir, "bronze_user_events")
    behavior = silver.user_behavior(events)
    return gold.executive_dashboard(
        spark, DASHBOARD_AS_OF,
        daily=run_daily_summary(spark, source_dir),
        events=events,
        customers=gold.customer_analytics(behavior, CUSTOMER_AS_OF),
        products=load(spark, source_dir, "bronze_products"),
    )


def run_bronze_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the five silver tables from bronze; rows written per table."""
    return bronze_to_silver(bronze_frames(spark, source_dir), Lakehouse(spark), utc_datetime(RUN_TIME))


def run_silver_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver, then the five gold marts from the silver tables; rows written per gold table."""
    lakehouse = Lakehouse(spark)
    bronze_to_silver(bronze_frames(spark, source_dir), lakehouse, utc_datetime(RUN_TIME))
    return silver_to_gold(lakehouse, utc_datetime(RUN_TIME))


def run_medallion_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch refresh, bronze to silver to gold; rows written per table."""
    return medallion_refresh(bronze_frames(spark, source_dir), Lakehouse(spark), utc_datetime(RUN_TIME))
