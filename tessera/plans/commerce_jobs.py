"""Jobs on the cleaned click stream: cleaning, erasure, sales, cohorts, scores, the purchase funnel and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas
from tessera.catalog import Lakehouse
from tessera.operators import cleaning, commerce, dims, erasure, predict
from tessera.plans.common import load, utc_datetime
from tessera.session import checkpoint_root, new_run_dir

SEGMENTS_AS_OF = "2025-07-01"
PREDICTION_AS_OF = "2025-06-24"


def cleaned_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_events(load(spark, source_dir, "bronze_user_events"))


def _purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.priced_purchases(cleaned_events(spark, source_dir), load(spark, source_dir, "bronze_products"))


def run_clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned click stream, one row per event id; invalid rows go to a quarantine table."""
    lakehouse = Lakehouse(spark, "clean_events")
    name, _ = cleaning.store_clean(load(spark, source_dir, "bronze_user_events"), "bronze_user_events", lakehouse)
    return lakehouse.table(name)


def run_clean_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five bronze tables cleaned, with invalid, duplicate and clean rows per table."""
    frames = {name: load(spark, source_dir, name) for name in schemas.BRONZE}
    return cleaning.clean_bronze(frames, Lakehouse(spark, "clean_bronze"))


def run_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per product category at the prices valid when the purchases were made."""
    return commerce.category_sales(_purchases(spark, source_dir))


def run_customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cohorts: how many customers come back in each later week."""
    return commerce.customer_cohorts(cleaned_events(spark, source_dir))


def run_declining_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers for a retention campaign: their activity in the last week fell to half of their usual or less."""
    return commerce.declining_customers(cleaned_events(spark, source_dir), SEGMENTS_AS_OF)


def run_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers scored from 1 to 5 by recency, frequency and value of their purchases."""
    purchases = _purchases(spark, source_dir)
    checkpoint_root(spark)
    return commerce.customer_segments(purchases, SEGMENTS_AS_OF)


def run_purchase_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys from view to click to purchase per product category."""
    products = dims.dim_product(load(spark, source_dir, "bronze_products"))
    return commerce.purchase_funnel(cleaned_events(spark, source_dir), products)


def run_erase_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal rows of deleted customers left out of three tables written anew; rows erased per table."""
    frames = {name: load(spark, source_dir, name) for name in erasure.TABLES}
    return erasure.erase_customers(frames, new_run_dir(spark, "erase_customers"))


def run_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of every product that customers will buy in the next seven days."""
    events, products = cleaned_events(spark, source_dir), load(spark, source_dir, "bronze_products")
    checkpoint_root(spark)
    return predict.demand_forecast(events, products, utc_datetime(PREDICTION_AS_OF))


def run_product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for every customer that they have not bought yet."""
    events, products = cleaned_events(spark, source_dir), dims.dim_product(load(spark, source_dir, "bronze_products"))
    checkpoint_root(spark)
    return predict.recommend_products(events, products, utc_datetime(PREDICTION_AS_OF))
