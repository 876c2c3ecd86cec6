"""Decoding message-bus records into typed bronze rows.

Each record's ``value`` is UTF-8 JSON parsed against a fixed, all-nullable
schema. Fields are taken by exact name; undeclared fields are ignored; a field
of the wrong type becomes NULL on its own (partial results), and a value that is
NULL or not a JSON object gives a row of NULLs. Every record yields exactly one
row, producer retries included. The same functions serve batch and streaming.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera import schemas
from tessera.functions import parse_loose_time
from tessera.functions.columns import parse_date


def read_json(value: Column, schema: StructType | str) -> Column:
    """JSON text read as ``schema``; no object, or an object followed by other text, counts as unreadable."""
    text = F.when(F.rtrim(value, F.lit(" \t\r\n")).endswith("}"), value)
    return F.from_json(text, schema, {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def decode_json(records: DataFrame, payload: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """``payload`` fields as top-level columns, plus the record columns named in ``keep``."""
    parsed = read_json(F.col("value").cast("string"), payload)
    return records.select(parsed.alias("_payload"), *keep).select("_payload.*", *keep)


def _stamp(as_of: dt.datetime | None) -> Column:
    """Ingestion time: the given instant, or the micro-batch's current time."""
    return (F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()).alias(
        "ingestion_timestamp")


def ingest_user_events(records: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """``user-events`` records -> bronze_user_events rows."""
    d = decode_json(records, schemas.USER_EVENT_PAYLOAD)
    return d.select("event_id", "user_id", "event_type", "product_id",
                    parse_loose_time("event_timestamp").alias("event_timestamp"), _stamp(as_of))


def ingest_weather(records: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """``weather-data`` records -> bronze_weather_data rows."""
    d = decode_json(records, schemas.WEATHER_PAYLOAD)
    return d.select("location_id", "weather_condition", "temperature", "wind_speed", "data_delay_hours",
                    parse_loose_time("observation_time").alias("observation_time"), _stamp(as_of))


def ingest_products(records: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """``products`` records -> bronze_products rows."""
    d = decode_json(records, schemas.PRODUCT_PAYLOAD)
    return d.select("product_id", "title", "price", "category", "rating_score", "rating_count",
                    parse_date("ingestion_date").alias("ingestion_date"), _stamp(as_of))


def ingest_api_logs(records: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """``api-logs`` records -> bronze_api_logs rows."""
    d = decode_json(records, schemas.API_LOG_PAYLOAD)
    return d.select("log_id", "api_source", "response_time_ms", "success_flag",
                    parse_loose_time("call_timestamp").alias("call_timestamp"), _stamp(as_of))


def ingest_user_posts(records: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """``user-posts`` records -> bronze_user_posts rows."""
    d = decode_json(records, schemas.USER_POST_PAYLOAD)
    return d.select("post_id", "user_id", "title",
                    parse_loose_time("created_timestamp").alias("created_timestamp"), _stamp(as_of))


# topic -> (bronze table, decoder), in the order the ingestion job starts its streams.
BRONZE_STREAMS = {
    schemas.USER_EVENTS_TOPIC: ("bronze_user_events", ingest_user_events),
    schemas.WEATHER_TOPIC: ("bronze_weather_data", ingest_weather),
    schemas.PRODUCTS_TOPIC: ("bronze_products", ingest_products),
    schemas.API_LOGS_TOPIC: ("bronze_api_logs", ingest_api_logs),
    schemas.USER_POSTS_TOPIC: ("bronze_user_posts", ingest_user_posts),
}


# Cross-check SQL (DuckDB) for each decoder over the topic_records table. Field
# kinds: text, int, double, bool, time ('yyyy-MM-dd HH:mm:ss', 'T' or fraction
# allowed) and date ('yyyy-MM-dd').
_FIELD_SQL = {
    "text": "json_extract_string(j, '$.{f}')",
    "int": "case when json_type(j, '$.{f}') in ('BIGINT', 'UBIGINT') "
           "then try_cast(json_extract(j, '$.{f}') as integer) end",
    "double": "case when json_type(j, '$.{f}') in ('DOUBLE', 'BIGINT', 'UBIGINT') "
              "then json_extract(j, '$.{f}')::double end",
    "bool": "case when json_type(j, '$.{f}') = 'BOOLEAN' then json_extract(j, '$.{f}')::boolean end",
    "time": "case when regexp_full_match(json_extract_string(j, '$.{f}'), "
            "'\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') "
            "then timezone('UTC', try_cast(replace(json_extract_string(j, '$.{f}'), 'T', ' ') as timestamp)) end",
    "date": "case when regexp_full_match(json_extract_string(j, '$.{f}'), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            "then try_cast(json_extract_string(j, '$.{f}') as date) end",
}


def decoder_sql(topic: str, fields: list[tuple[str, str]]) -> str:
    """DuckDB SQL decoding ``topic`` records into ``fields`` (name, kind)."""
    cols = ",\n       ".join(_FIELD_SQL[kind].format(f=name) + f" as {name}" for name, kind in fields)
    return (
        "with r as (select try_cast(decode(value) as json) as j0 from topic_records "
        f"where topic = '{topic}'),\n"
        "f as (select case when json_type(j0) = 'OBJECT' then j0 end as j from r)\n"
        f"select {cols}\nfrom f"
    )


USER_EVENTS_SQL = decoder_sql(schemas.USER_EVENTS_TOPIC, [
    ("event_id", "text"), ("user_id", "text"), ("event_type", "text"), ("product_id", "text"),
    ("event_timestamp", "time")])
WEATHER_SQL = decoder_sql(schemas.WEATHER_TOPIC, [
    ("location_id", "text"), ("weather_condition", "text"), ("temperature", "double"), ("wind_speed", "double"),
    ("data_delay_hours", "int"), ("observation_time", "time")])
PRODUCTS_SQL = decoder_sql(schemas.PRODUCTS_TOPIC, [
    ("product_id", "int"), ("title", "text"), ("price", "double"), ("category", "text"),
    ("rating_score", "double"), ("rating_count", "int"), ("ingestion_date", "date")])
API_LOGS_SQL = decoder_sql(schemas.API_LOGS_TOPIC, [
    ("log_id", "text"), ("api_source", "text"), ("response_time_ms", "int"), ("success_flag", "bool"),
    ("call_timestamp", "time")])
USER_POSTS_SQL = decoder_sql(schemas.USER_POSTS_TOPIC, [
    ("post_id", "int"), ("user_id", "int"), ("title", "text"), ("created_timestamp", "time")])
