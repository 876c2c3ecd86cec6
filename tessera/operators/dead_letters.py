"""Messages that lose something on their way into the bronze tables.

A record is a dead letter when at least one field of its topic would be NULL in bronze. It is set aside with
its key and value as they came, so that it can be repaired and sent again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions import parse_loose_time
from tessera.functions.columns import parse_date
from tessera.operators.ingest import read_json

PAYLOADS = {
    schemas.USER_EVENTS_TOPIC: schemas.USER_EVENT_PAYLOAD,
    schemas.WEATHER_TOPIC: schemas.WEATHER_PAYLOAD,
    schemas.PRODUCTS_TOPIC: schemas.PRODUCT_PAYLOAD,
    schemas.API_LOGS_TOPIC: schemas.API_LOG_PAYLOAD,
    schemas.USER_POSTS_TOPIC: schemas.USER_POST_PAYLOAD,
}
# Fields that travel as text and are parsed on the way into bronze.
PARSED_FIELDS = {
    "event_timestamp": parse_loose_time, "observation_time": parse_loose_time, "call_timestamp": parse_loose_time,
    "created_timestamp": parse_loose_time, "ingestion_date": parse_date,
}
DEAD_LETTER = schemas.ddl(
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
    "reason string, null_fields string")


def _lost_fields(payload: Column, names: list[str]) -> Column:
    """Names of the fields that are NULL in bronze, in alphabetical order."""
    stored = {n: PARSED_FIELDS.get(n, lambda c: c)(payload[n]) for n in sorted(names)}
    return F.array_compact(F.array(*[F.when(value.isNull(), F.lit(n)) for n, value in stored.items()]))


def dead_letters(records: DataFrame) -> DataFrame:
    """The records that bronze cannot hold completely, with ``reason`` and ``null_fields``.

    Reasons: ``no_value``; ``not_object`` (the value is no JSON object); ``bad_field`` (a field is there, but
    cannot be read as its type); ``missing_field``. Works on batches and streams in one pass over all topics.
    """
    text = F.col("value").cast("string")
    read = records.where(F.col("topic").isin(*PAYLOADS)).select(
        "*", read_json(text, "map<string,string>").alias("_given"),
        *[F.when(F.col("topic") == topic, read_json(text, payload)).alias(f"_{topic}") for topic, payload in PAYLOADS.items()])
    lost = F.coalesce(*[F.when(F.col("topic") == topic, _lost_fields(F.col(f"`_{topic}`"), payload.names))
                        for topic, payload in PAYLOADS.items()])
    found = read.withColumn("_lost", lost).where(F.size("_lost") > 0)
    unreadable = F.exists("_lost", lambda name: F.element_at("_given", name).isNotNull())
    reason = (F.when(F.col("value").isNull(), "no_value").when(F.col("_given").isNull(), "not_object")
              .when(unreadable, "bad_field").otherwise("missing_field"))
    return found.withColumns({"reason": reason, "null_fields": F.array_join("_lost", ",")}).select(*DEAD_LETTER.names)
