"""Readers for tables and message-bus topics, batch and streaming."""

from tessera.sources.tables import read_stream_table, read_table, table_path
from tessera.sources.topics import read_topic_records

__all__ = ["read_stream_table", "read_table", "read_topic_records", "table_path"]
