"""Table maintenance: deduplication, retention, compaction, schema evolution, inventory.

Jobs here that rewrite data always write to a new location and leave their
input untouched; they never delete anything they did not create.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tessera.catalog import Lakehouse, conform
from tessera.functions import int_key, utc_date

EVENT_COLUMNS = ["event_id", "user_id", "event_type", "product_id", "event_timestamp", "ingestion_timestamp"]


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per event id: the latest ingested version.

    Ties on ingestion time go to the greatest (event time, user, type, product),
    NULL lowest. Implemented as a max over a struct per id (partial aggregation),
    not as a window, so a repeated id costs one row per task before the shuffle.
    """
    order = ["ingestion_timestamp", "event_timestamp", "user_id", "event_type", "product_id"]
    best = events.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.max(F.struct(*order)).alias("b"))
    return best.select("event_id", "b.user_id", "b.event_type", "b.product_id", "b.event_timestamp",
                       "b.ingestion_timestamp")


# Retention per layer: 90 days of bronze, two calendar years of silver, seven of gold.
RETENTION_DAYS = {"bronze": 90}
RETENTION_YEARS = {"silver": 2, "gold": 7}


def retention_cutoff(as_of: dt.datetime, layer: str) -> dt.datetime:
    """The earliest time that ``layer`` keeps on the run date ``as_of``."""
    if layer in RETENTION_DAYS:
        return as_of - dt.timedelta(days=RETENTION_DAYS[layer])
    year = as_of.year - RETENTION_YEARS[layer]
    leap_day = (as_of.month, as_of.day) == (2, 29) and not calendar.isleap(year)
    return as_of.replace(year=year, day=28 if leap_day else as_of.day)


def apply_retention(df: DataFrame, as_of: dt.datetime, layer: str, time_column: str) -> DataFrame:
    """Rows of ``df`` whose ``time_column`` lies within the layer's retention before ``as_of``.

    Rows without a time stay, as nothing shows that they are old. A pure filter on the time column, so it
    is pushed down to the scan.
    """
    cutoff = retention_cutoff(as_of, layer)
    if isinstance(df.schema[time_column].dataType, DateType):
        cutoff = cutoff.date()
    return df.filter(F.col(time_column).isNull() | (F.col(time_column) >= F.lit(cutoff)))


LARGEST_FILE_BYTES = 1 << 30
TARGET_FILE_BYTES = 960 << 20  # close below the largest size, as sizes are estimates


def estimated_row_bytes(df: DataFrame) -> float:
    """Stored bytes per row of a file-based DataFrame, from its files' sizes and row counts."""
    files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s")) \
        .groupBy("p").agg(F.first("s").alias("s"), F.count(F.lit(1)).alias("n"))
    stats = files.agg(F.sum("s").alias("bytes"), F.sum("n").alias("rows")).first()
    return (stats["bytes"] or 0) / max(stats["rows"] or 0, 1)


def compact_table(df: DataFrame, target: str, row_bytes: float, partition_column: str = "ingestion_date",
                  time_column: str = "ingestion_timestamp", target_file_bytes: int = TARGET_FILE_BYTES,
                  compression: str = "snappy", partition: Column | None = None) -> None:
    """Rewrite ``df`` at ``target`` partitioned by ``partition``, by default the UTC date of ``time_column``.

    Each partition gets ceil(bytes / target) output files: rows are spread over that
    many salted shuffle partitions (so one large date is written by many tasks)
    and files roll over at the row count of the largest file allowed.
    """
    dated = df.withColumn(partition_column, utc_date(time_column) if partition is None else partition)
    per_date = {r[0]: r[1] for r in dated.groupBy(partition_column).count().collect()}  # one row per date
    files = {d: max(1, math.ceil(n * row_bytes / target_file_bytes)) for d, n in per_date.items()}
    total = max(1, sum(files.values()))
    rows_per_file = max(1, int(max(target_file_bytes, LARGEST_FILE_BYTES) / max(row_bytes, 1.0)))
    if len(files) > 0:
        counts = F.create_map(*[x for d, n in files.items() if d is not None for x in (F.lit(d), F.lit(n))]) \
            if any(d is not None for d in files) else None
        n_files = F.coalesce(counts[F.col(partition_column)] if counts is not None else F.lit(None),
                             F.lit(files.get(None, 1)))
        salt = F.pmod(F.xxhash64(*df.columns), n_files)
        dated = dated.repartition(total, F.col(partition_column), salt)
    (dated.write.mode("errorifexists").option("compression", compression)
     .option("maxRecordsPerFile", rows_per_file).partitionBy(partition_column).parquet(target))


EVOLVED_EVENTS = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("event_id", "string"), ("user_id", "string"), ("event_type", "string"), ("product_id", "integer"),
        ("event_time", "timestamp"), ("ingestion_timestamp", "timestamp"), ("source_system", "string")]]})


def evolve_schema(df: DataFrame, target: StructType = EVOLVED_EVENTS,
                  renames: dict[str, str] | None = None,
                  retypes: dict[str, Callable] | None = None) -> DataFrame:
    """Conform rows of the old click-stream schema (or the new one) to ``target`` by name.

    Renamed columns are moved, retyped columns converted (product ids parsed as
    integers), added columns are NULL. Rows already in the new schema pass
    unchanged, so later appends of either shape conform the same way.
    """
    renames = {"event_timestamp": "event_time"} if renames is None else renames
    retypes = {"product_id": int_key} if retypes is None else retypes
    for old, new in renames.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    for name, convert in retypes.items():
        if name in df.columns and dict(df.dtypes)[name] == "string":
            df = df.withColumn(name, convert(name))
    return conform(df, target)


def file_stats(df: DataFrame, table_name: str) -> DataFrame:
    """Rows per data file of a file-based table, with the file's name and stored size."""
    return df.select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_size").alias("file_size")).groupBy("file_name", "file_size").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "file_name", F.col("file_size").cast("bigint"), "row_count")


def layer_of(name: str) -> str:
    prefix = name.split("_", 1)[0]
    return prefix if prefix in ("bronze", "silver", "gold") else "other"


def table_inventory(spark: SparkSession, expected: list[str], reader: Callable[[str], DataFrame]) -> DataFrame:
    """Per expected table: exists, column count, row count (-1 when missing) and status."""
    rows = []
    for name in expected:
        try:
            df = reader(name)
            columns = len(df.columns)
            count = df.agg(F.count(F.lit(1))).first()[0]
            rows.append((name, layer_of(name), True, columns, count, "SUCCESS"))
        except Exception:
            rows.append((name, layer_of(name), False, None, -1, "FAILED"))
    return spark.createDataFrame(rows, "table_name string, layer string, table_exists boolean, "
                                       "column_count int, row_count bigint, status string")


def layer_presence(inventory: DataFrame) -> DataFrame:
    """Per layer: expected tables, tables present and the share present (from ``table_inventory``)."""
    return inventory.groupBy("layer").agg(
        F.count(F.lit(1)).cast("bigint").alias("expected_tables"),
        F.count_if("table_exists").cast("bigint").alias("present_tables"),
    ).withColumn("present_share", F.col("present_tables") / F.col("expected_tables")).orderBy("layer")


def convert_tables(spark: SparkSession, sources: dict[str, str], lakehouse: Lakehouse) -> DataFrame:
    """Rewrite each Parquet folder as a catalog table, read it back and compare row counts.

    A table that fails is reported as FAILED with ``table_rows`` -1; the others
    still proceed.
    """
    rows = []
    for name, path in sources.items():
        source_rows = -1
        try:
            df = spark.read.parquet(path)
            source_rows = df.agg(F.count(F.lit(1))).first()[0]
            lakehouse.replace(df, name)
            table_rows = lakehouse.table(name).agg(F.count(F.lit(1))).first()[0]
            status = "SUCCESS" if table_rows == source_rows else "FAILED"
        except Exception:
            table_rows, status = -1, "FAILED"
        rows.append((name, source_rows, table_rows, status))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, table_rows bigint, status string")


def create_tables(lakehouse: Lakehouse, definitions: dict[str, tuple[StructType, list[str], str]]) -> list[str]:
    """Idempotently create each table (schema, partition columns, format) at its location."""
    spark = lakehouse.spark
    created = []
    for name, (schema, partition_by, fmt) in definitions.items():
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {lakehouse.name(name)} ({cols}) USING {fmt}{parts} "
                  f"LOCATION '{lakehouse.location(name)}'")
        created.append(name)
    return created


DEDUPLICATE_EVENTS_SQL = """
select event_id, user_id, event_type, product_id, event_timestamp, ingestion_timestamp from (
  select *, row_number() over (partition by event_id order by ingestion_timestamp desc nulls last,
         event_timestamp desc nulls last, user_id desc nulls last, event_type desc nulls last,
         product_id desc nulls last) as rn
  from bronze_user_events where event_id is not null
) where rn = 1
"""

RETENTION_SQL = """
select * from bronze_user_events where ingestion_timestamp >= timestamptz '2025-06-17 00:00:00+00'
"""

COMPACT_SQL = """
select *, cast(timezone('UTC', ingestion_timestamp) as date) as ingestion_date from bronze_user_events
"""

EVOLVE_SCHEMA_SQL = """
select event_id, user_id, event_type,
       case when regexp_full_match(product_id, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') then
         try_cast(case when regexp_extract(product_id, '^\\s*([+-]?\\d*)', 1) in ('', '+', '-') then '0'
                       else regexp_extract(product_id, '^\\s*([+-]?\\d*)', 1) end as integer) end as product_id,
       event_timestamp as event_time, ingestion_timestamp, null::varchar as source_system
from bronze_user_events
"""
