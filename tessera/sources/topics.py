"""Message-bus records: the Kafka envelope, from a broker or from stored records.

Both paths yield the same columns (``key, value, topic, partition, offset,
timestamp, timestampType``), so every decoder works on either. With a broker,
``kafka_options`` carries at least ``kafka.bootstrap.servers``; otherwise the
records are read from a stored table of the same shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import TOPIC_RECORD
from tessera.sources.tables import read_stream_table, read_table


def read_topic_records(spark: SparkSession, topics: Sequence[str] | str,
                       source: str | None = None, streaming: bool = False,
                       kafka_options: dict[str, str] | None = None,
                       starting_offsets: str = "earliest",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topics`` (a list or a comma-separated string).

    With ``kafka_options`` the records come from the broker (streaming or a
    bounded batch read); the multi-topic form tolerates lost offsets as the
    original job did. Otherwise ``source`` names a stored table of records and
    the topic filter is pushed down to its scan.
    """
    if isinstance(topics, str):
        topics = [t.strip() for t in topics.split(",") if t.strip()]
    if kafka_options:
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("subscribe", ",".join(topics))
        reader = reader.option("startingOffsets", starting_offsets)
        if len(topics) > 1:
            reader = reader.option("failOnDataLoss", "false")
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return reader.load()
    if source is None:
        raise ValueError("either a stored records table or kafka_options is required")
    if streaming:
        records = read_stream_table(spark, source, TOPIC_RECORD, max_files_per_trigger=max_files_per_trigger)
    else:
        records = read_table(spark, source)
    return records.filter(F.col("topic").isin(list(topics)))
