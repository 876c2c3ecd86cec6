"""Cleaning of the bronze tables: standard texts, valid rows, one row per business key, quarantine.

A row is judged on its standardized values, but goes to quarantine exactly as it came, with the reason.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.catalog import Lakehouse
from tessera.functions import int_key

EDGES = " \t\r\n"
EVENT_TYPES = ("click", "purchase", "view")


@dataclass(frozen=True)
class CleaningRule:
    """How one table is cleaned: its business key, other required columns, and columns read in a special way."""

    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    readers: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


RULES = {
    "bronze_user_events": CleaningRule(
        key=("event_id",), required=("user_id", "event_type", "event_timestamp"),
        readers={"event_type": lower_ascii, "product_id": int_key}, allowed={"event_type": EVENT_TYPES}),
    "bronze_products": CleaningRule(key=("product_id", "ingestion_timestamp")),
    "bronze_weather_data": CleaningRule(key=("location_id", "observation_time")),
    "bronze_api_logs": CleaningRule(key=("log_id",), required=("call_timestamp",)),
    "bronze_user_posts": CleaningRule(key=("post_id",), required=("user_id", "created_timestamp")),
}


def standard_columns(df: DataFrame, rule: CleaningRule) -> dict[str, Column]:
    """Every column of ``df`` as its standardized value.

    Texts lose the spaces, tabs and line breaks around them, and empty text becomes NULL.
    """
    columns = {}
    for f in df.schema.fields:
        value = F.col(f.name)
        if isinstance(f.dataType, StringType):
            value = F.nullif(F.btrim(value, F.lit(EDGES)), F.lit(""))
        columns[f.name] = rule.readers.get(f.name, lambda c: c)(value)
    return columns


def fault(columns: dict[str, Column], rule: CleaningRule) -> Column:
    """Why a row is invalid, NULL for a valid one; the first fault found counts."""
    missing = [F.when(columns[c].isNull(), F.lit(f"{c} is missing")) for c in (*rule.key, *rule.required)]
    unknown = [F.when(~columns[c].isin(*values), F.lit(f"{c} is unknown")) for c, values in rule.allowed.items()]
    return F.coalesce(*missing, *unknown)


def latest_by_key(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per key: the latest ingested; ties go to the greatest other values, in column order, NULL lowest.

    The maximum is taken inside every task first, so a key with many copies sends one row per task.
    """
    order = sorted((c for c in rows.columns if c not in key), key=lambda c: c != "ingestion_timestamp")
    best = rows.groupBy(*key).agg(F.max(F.struct(*order)).alias("best"))
    return best.select(*[F.col(c) if c in key else F.col(f"best.{c}").alias(c) for c in rows.columns])


def clean(df: DataFrame, rule: CleaningRule) -> DataFrame:
    """Valid rows of ``df`` with standardized values, one per business key."""
    columns = standard_columns(df, rule)
    return latest_by_key(df.where(fault(columns, rule).isNull()).select(
        *[value.alias(name) for name, value in columns.items()]), rule.key)


def clean_events(events: DataFrame) -> DataFrame:
    """The cleaned click stream: one row per event id, known event types only, product ids as integers.

    Late events, events from the future and events without a product are valid. Of several valid rows of one
    event the latest ingested stays; ties go to the greatest event time, user, type and product.
    """
    ordered = events.select("event_id", "event_timestamp", "user_id", "event_type", "product_id", "ingestion_timestamp")
    return clean(ordered, RULES["bronze_user_events"]).select(
        "event_id", "user_id", "event_type", "product_id", "event_timestamp", "ingestion_timestamp")


def quarantined(df: DataFrame, rule: CleaningRule) -> DataFrame:
    """Invalid rows of ``df``, unchanged, with ``reason``."""
    return df.withColumn("reason", fault(standard_columns(df, rule), rule)).where("reason is not null")


def store_clean(df: DataFrame, name: str, lakehouse: Lakehouse) -> tuple[str, str]:
    """Replace the clean table and the quarantine table of bronze table ``name``; returns their names."""
    clean_name, quarantine_name = name.replace("bronze_", "clean_"), name.replace("bronze_", "quarantine_")
    rule = RULES[name]
    lakehouse.replace(clean_events(df) if name == "bronze_user_events" else clean(df, rule), clean_name)
    lakehouse.replace(quarantined(df, rule), quarantine_name)
    return clean_name, quarantine_name


def clean_bronze(frames: dict[str, DataFrame], lakehouse: Lakehouse) -> DataFrame:
    """Clean every bronze table into ``lakehouse`` and report what became of its rows.

    ``input_rows`` is the sum of ``invalid_rows`` (in quarantine), ``duplicate_rows`` (valid, but not the
    latest of their key) and ``clean_rows``.
    """
    reports = []
    for name, df in frames.items():
        clean_name, quarantine_name = store_clean(df, name, lakehouse)
        for kind, rows in (("input_rows", df), ("clean_rows", lakehouse.table(clean_name)),
                           ("invalid_rows", lakehouse.table(quarantine_name))):
            reports.append(rows.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n"))
    counts = reduce(DataFrame.unionByName, reports).groupBy("table_name").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind) for kind in ("input_rows", "invalid_rows", "clean_rows")])
    return counts.select("table_name", "input_rows", "invalid_rows",
                         (F.col("input_rows") - F.col("invalid_rows") - F.col("clean_rows")).alias("duplicate_rows"),
                         "clean_rows")


# Cross-check SQL (DuckDB). The standardized click stream, valid or not; all event queries build on it.
STANDARD_EVENTS_SQL = r"""
select nullif(trim(event_id, e' \t\r\n'), '') as event_id, nullif(trim(user_id, e' \t\r\n'), '') as user_id,
       translate(nullif(trim(event_type, e' \t\r\n'), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as event_type,
       case when regexp_full_match(trim(product_id, e' \t\r\n'), '[+-]?(\d+(\.\d*)?|\.\d+)')
            then try_cast(trunc(try_cast(trim(product_id, e' \t\r\n') as decimal(38, 9))) as integer) end as product_id,
       event_timestamp, ingestion_timestamp
from bronze_user_events
"""

CLEAN_EVENTS_SQL = f"""
select * from ({STANDARD_EVENTS_SQL})
where event_id is not null and user_id is not null and event_timestamp is not null
  and event_type in ('click', 'purchase', 'view')
qualify row_number() over (partition by event_id order by ingestion_timestamp desc nulls last,
  event_timestamp desc, user_id desc, event_type desc, product_id desc nulls last) = 1
"""

CLEAN_BRONZE_SQL = f"""
with e as ({STANDARD_EVENTS_SQL}),
rows as (
  select 'bronze_user_events' as table_name, event_id as k1, '' as k2,
         event_id is not null and user_id is not null and event_timestamp is not null
         and coalesce(event_type in ('click', 'purchase', 'view'), false) as valid from e
  union all select 'bronze_products', product_id::varchar, ingestion_timestamp::varchar,
         product_id is not null and ingestion_timestamp is not null from bronze_products
  union all select 'bronze_weather_data', trim(location_id, e' \\t\\r\\n'), observation_time::varchar,
         coalesce(trim(location_id, e' \\t\\r\\n') <> '', false) and observation_time is not null from bronze_weather_data
  union all select 'bronze_api_logs', trim(log_id, e' \\t\\r\\n'), '',
         coalesce(trim(log_id, e' \\t\\r\\n') <> '', false) and call_timestamp is not null from bronze_api_logs
  union all select 'bronze_user_posts', post_id::varchar, '',
         post_id is not null and user_id is not null and created_timestamp is not null from bronze_user_posts
)
select table_name, count(*) as input_rows, count(*) filter (not valid) as invalid_rows,
       count(*) filter (valid) - count(distinct (k1, k2)) filter (valid) as duplicate_rows,
       count(distinct (k1, k2)) filter (valid) as clean_rows
from rows group by table_name
"""
