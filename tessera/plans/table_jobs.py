"""Table maintenance jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.catalog import Lakehouse, conform
from tessera.operators import tables
from tessera.plans.common import load, utc_datetime
from tessera.session import new_run_dir, use_utc
from tessera.sources import read_table, table_path

RETENTION_AS_OF = "2025-09-15 00:00:00"
STORED_TABLES = ["topic_records", "bronze_user_events", "bronze_products", "bronze_weather_data",
                 "bronze_api_logs", "bronze_user_posts", "customer_updates", "reprocessing_queue",
                 "quality_audit_log"]
BRONZE_TABLES = list(schemas.BRONZE)


def run_deduplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per event id, the latest ingested version."""
    return tables.deduplicate_events(load(spark, source_dir, "bronze_user_events"))


def run_apply_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept bronze rows, written to a new location; the input stays as it is."""
    kept = tables.apply_retention(load(spark, source_dir, "bronze_user_events"),
                                  utc_datetime(RETENTION_AS_OF), "bronze", "ingestion_timestamp")
    path = new_run_dir(spark, "retention_bronze_user_events")
    kept.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*tables.EVENT_COLUMNS)


def run_compact_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The click stream rewritten into large Snappy files partitioned by ingestion date."""
    events = load(spark, source_dir, "bronze_user_events")
    path = new_run_dir(spark, "compact_bronze_user_events")
    tables.compact_table(events, path, tables.estimated_row_bytes(events))
    return spark.read.parquet(path).select(*tables.EVENT_COLUMNS, F.col("ingestion_date").cast("date"))


def run_evolve_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The click stream conformed to its evolved schema, written to a new location."""
    evolved = tables.evolve_schema(load(spark, source_dir, "bronze_user_events"))
    path = new_run_dir(spark, "evolved_bronze_user_events")
    evolved.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_file_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data files of each stored table with size and row count."""
    use_utc(spark)
    parts = [tables.file_stats(read_table(spark, table_path(source_dir, t)), t) for t in STORED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_verify_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Existence, column count, row count and status of the expected tables."""
    expected = STORED_TABLES + ["silver_user_behavior", "gold_daily_summary"]
    return tables.table_inventory(spark, expected, lambda t: spark.read.parquet(table_path(source_dir, t)))


def run_convert_parquet_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze Parquet folders rewritten as catalog tables, with both row counts."""
    lakehouse = Lakehouse(spark, database="bronze_catalog")
    return tables.convert_tables(spark, {t: table_path(source_dir, t) for t in BRONZE_TABLES}, lakehouse)


def layer_definitions() -> dict:
    """Every table of the lakehouse: bronze, silver, gold and the partitioned helper tables."""
    defs = {name: (schema, [], "parquet") for name, schema in schemas.BRONZE.items()}
    defs.update({name: (schema, [], "parquet") for name, schema in schemas.SILVER.items()})
    defs.update({name: (schema, [], "parquet") for name, schema in schemas.GOLD.items()})
    defs.update({name: (schema, parts, "parquet") for name, (schema, parts) in schemas.HELPER.items()})
    return defs


def run_create_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create every missing table, load the landed bronze files into empty ones, report each table.

    Tables that already hold rows stay as they are.
    """
    lakehouse = Lakehouse(spark)
    definitions = layer_definitions()
    tables.create_tables(lakehouse, definitions)
    for name in schemas.BRONZE:
        if lakehouse.table(name).isEmpty():
            landed = load(spark, source_dir, name)
            conform(landed, schemas.BRONZE[name]).write.insertInto(lakehouse.name(name))
    rows = []
    for name, (schema, parts, fmt) in definitions.items():
        rows.append((name, tables.layer_of(name), fmt, lakehouse.location(name), ",".join(parts),
                     len(lakehouse.table(name).columns)))
    info = spark.createDataFrame(rows, "table_name string, layer string, format string, location string, "
                                       "partition_columns string, column_count int")
    counts = tables.table_inventory(spark, list(definitions), lambda t: lakehouse.table(t)).select(
        "table_name", "row_count")
    return info.join(counts, "table_name", "left")
