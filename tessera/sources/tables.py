"""Batch and streaming scans of stored tables.

A table is named either by a catalog name (``db.table`` or ``table``) or by a
location: a Parquet folder, a single Parquet file or a glob.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder holding one ``<name>.parquet`` per table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _is_location(name_or_path: str) -> bool:
    return "/" in name_or_path or name_or_path.endswith(".parquet")


def read_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet",
               schema: StructType | None = None) -> DataFrame:
    """Batch scan of a catalog table or of files at a location."""
    if not _is_location(name_or_path):
        return spark.table(name_or_path)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(name_or_path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file, in any store that the session can read."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(location)


def read_stream_table(spark: SparkSession, path: str, schema: StructType,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of the files at ``path`` with a fixed schema.

    A file source watches a folder; when ``path`` names one file, its folder is
    watched with a name filter so only that file is read.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder or ".")
    return reader.load(path)
