"""Shared pieces of the runnable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.session import use_utc
from tessera.sources import read_table, table_path

UTC = dt.timezone.utc


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` from ``source_dir``, with the session switched to UTC."""
    use_utc(spark)
    return read_table(spark, table_path(source_dir, name))


def utc_datetime(text: str) -> dt.datetime:
    """'yyyy-MM-dd[ HH:mm:ss]' as an aware UTC datetime."""
    value = dt.datetime.fromisoformat(text)
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)

