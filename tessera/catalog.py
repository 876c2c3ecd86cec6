"""Catalog tables of the lakehouse: one database, one folder per table.

Tables are registered in the session catalog as Parquet tables with an explicit
location, so a job can replace a table's content (``overwrite``) or append to it
by column name, and a later session can find the files again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import output_root


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, cast to its types; missing ones become NULL."""
    cols = []
    present = set(df.columns)
    for field in schema.fields:
        col = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def overwrite_partitions(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions of ``path`` (keyed by ``by``) that ``df`` has rows for.

    Dynamic partition overwrite: other partitions are left as they are, so a
    recomputation of some dates (or a retried batch) replaces exactly its own
    output. A partition for which ``df`` has no rows is not touched.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).format(fmt).save(path))


def preview_table(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given (a top-n sort, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


class Lakehouse:
    """A database of tables stored under ``root``."""

    def __init__(self, spark: SparkSession, database: str = "lakehouse", root: str | None = None,
                 fmt: str = "parquet"):
        self.spark = spark
        self.database = database
        self.root = (root or f"{output_root(spark)}/lakehouse").rstrip("/")
        self.fmt = fmt
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{self.database}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def replace(self, df: DataFrame, table: str, schema: StructType | None = None,
                stamp: dt.datetime | None = None, partition_by: list[str] | None = None) -> None:
        """Replace the content of ``table`` with ``df`` (stamped and conformed when asked)."""
        df = self._prepare(df, schema, stamp)
        writer = df.write.mode("overwrite").format(self.fmt).option("path", self.location(table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(table))

    def append(self, df: DataFrame, table: str, schema: StructType | None = None,
               stamp: dt.datetime | None = None) -> None:
        """Append ``df`` to ``table`` by column name, creating the table if needed."""
        df = self._prepare(df, schema, stamp)
        if self.exists(table):
            df = conform(df, self.table(table).schema)
        df.write.mode("append").format(self.fmt).option("path", self.location(table)).saveAsTable(
            self.name(table))

    @staticmethod
    def _prepare(df: DataFrame, schema: StructType | None, stamp: dt.datetime | None) -> DataFrame:
        if stamp is not None:
            df = df.withColumn("ingestion_timestamp", F.lit(stamp).cast("timestamp"))
        if schema is not None:
            df = conform(df, schema)
        return df

    def row_counts(self, tables: list[str]) -> DataFrame:
        """``(table_name, row_count)`` of each table, read back from storage."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(t).alias("table_name"), "row_count")
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
