"""Retention and compaction of the silver and gold layers.

Both jobs refresh the layers in a database of their own and write their result to a new location; the
refreshed tables stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera import schemas
from tessera.catalog import Lakehouse
from tessera.operators import tables
from tessera.plans.common import utc_datetime
from tessera.plans.medallion import RUN_TIME, bronze_frames, medallion_refresh
from tessera.session import new_run_dir

# The column by which each table ages; None for tables without a business date.
BUSINESS_DATES = {
    "silver_user_behavior": "last_activity_date",
    "silver_product_analytics": None,
    "silver_weather_impact": "date",
    "silver_api_performance": "date",
    "silver_product_performance": "last_updated",
    "gold_customer_analytics": "last_order_date",
    "gold_daily_summary": "business_date",
    "gold_product_performance": None,
    "gold_executive_dashboard": "kpi_date",
    "gold_weather_correlation": "business_date",
}
RUN_DATES = {"silver": "2027-06-15", "gold": "2032-06-15"}
CODECS = {"silver": "snappy", "gold": "zstd"}
_FORMATS = {"silver": "yyyy-MM-dd", "gold": "yyyy-MM"}


def retain_layers(lakehouse: Lakehouse, target: str, run_dates: dict[str, str]) -> DataFrame:
    """Write what each table keeps on its layer's run date below ``target``; report kept and dropped rows."""
    spark, reports = lakehouse.spark, []
    for name, column in BUSINESS_DATES.items():
        layer, rows = tables.layer_of(name), lakehouse.table(name)
        as_of = utc_datetime(run_dates[layer])
        kept = tables.apply_retention(rows, as_of, layer, column) if column else rows
        kept.write.mode("errorifexists").parquet(f"{target}/{name}")
        stored = spark.read.schema(rows.schema).parquet(f"{target}/{name}")
        cutoff = F.lit(tables.retention_cutoff(as_of, layer).date())
        for found, is_kept in ((rows, False), (stored, True)):
            reports.append(found.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), cutoff.alias("cutoff_date"), F.lit(is_kept).alias("is_kept"), "n"))
    counts = reduce(DataFrame.unionByName, reports).groupBy("table_name", "cutoff_date").agg(
        F.sum(F.when(~F.col("is_kept"), F.col("n"))).alias("total_rows"),
        F.sum(F.when(F.col("is_kept"), F.col("n"))).alias("kept_rows"))
    return counts.withColumn("dropped_rows", F.col("total_rows") - F.col("kept_rows"))


def compact_layers(lakehouse: Lakehouse, target: str) -> DataFrame:
    """Rewrite silver by business date and gold by month below ``target``; report rows and files per partition."""
    spark, reports = lakehouse.spark, []
    for name, column in BUSINESS_DATES.items():
        layer, rows = tables.layer_of(name), lakehouse.table(name)
        value = F.date_format(column, _FORMATS[layer]) if column else F.lit(None).cast("string")
        tables.compact_table(rows, f"{target}/{name}", tables.estimated_row_bytes(rows), "partition_value",
                             compression=CODECS[layer], partition=value)
        schema = StructType(list(rows.schema)).add("partition_value", "string")
        files = spark.read.schema(schema).parquet(f"{target}/{name}").groupBy(
            "partition_value", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
        reports.append(files.groupBy("partition_value").agg(
            F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("file_count")).select(
            F.lit(name).alias("table_name"), "partition_value", "row_count",
            F.lit(CODECS[layer]).alias("compression"), "file_count"))
    return reduce(DataFrame.unionByName, reports)


def _refreshed(spark: SparkSession, source_dir: str, database: str) -> Lakehouse:
    lakehouse = Lakehouse(spark, database)
    medallion_refresh(bronze_frames(spark, source_dir), lakehouse, utc_datetime(RUN_TIME))
    return lakehouse


def run_layer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two years of silver and seven of gold by business date; kept and dropped rows per table."""
    return retain_layers(_refreshed(spark, source_dir, "layer_retention"), new_run_dir(spark, "layer_retention"), RUN_DATES)


def run_layer_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and gold in few large files; rows and files per table and partition."""
    return compact_layers(_refreshed(spark, source_dir, "layer_compaction"), new_run_dir(spark, "layer_compaction"))
