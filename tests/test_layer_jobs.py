"""Retention and compaction of the refreshed silver and gold tables."""

import pytest
from pyspark.sql import functions as F

from tessera.catalog import Lakehouse
from tessera.plans import layer_jobs


@pytest.fixture(scope="module")
def refreshed(spark, odd):
    return layer_jobs._refreshed(spark, odd, "layer_tests")


def test_retention_keeps_undated_rows_and_the_cutoff_day(spark, refreshed, tmp_path):
    report = {r.table_name: r for r in layer_jobs.retain_layers(refreshed, str(tmp_path / "kept"), layer_jobs.RUN_DATES).collect()}
    assert set(report) == set(layer_jobs.BUSINESS_DATES)
    for name, column in layer_jobs.BUSINESS_DATES.items():
        rows = refreshed.table(name)
        stays = F.col(column).isNull() | (F.to_date(column) >= "2025-06-15") if column else F.lit(True)
        kept = rows.where(stays)
        assert str(report[name].cutoff_date) == "2025-06-15"
        assert (report[name].total_rows, report[name].kept_rows) == (rows.count(), kept.count())
        stored = spark.read.schema(rows.schema).parquet(str(tmp_path / "kept" / name))
        assert stored.exceptAll(kept).isEmpty()
    assert any(r.dropped_rows for r in report.values())


def test_compaction_keeps_every_row_in_one_file_per_small_partition(spark, refreshed, tmp_path):
    report = layer_jobs.compact_layers(refreshed, str(tmp_path / "compact")).collect()
    assert {r.file_count for r in report} == {1}
    assert len({(r.table_name, r.partition_value) for r in report}) == len(report)
    for name in layer_jobs.BUSINESS_DATES:
        rows = refreshed.table(name)
        own = [r for r in report if r.table_name == name]
        assert sum(r.row_count for r in own) == rows.count()
        assert {r.compression for r in own} <= {"snappy" if name.startswith("silver") else "zstd"}
        stored = spark.read.schema(rows.schema).parquet(str(tmp_path / "compact" / name)).drop("partition_value")
        assert rows.exceptAll(stored).isEmpty()
