"""Table maintenance jobs: cross-check SQL, round trips and inventory."""

import os

import pytest

from tessera.operators import tables
from tessera.plans import table_jobs as t
from tests.helpers import assert_same, duckdb_rows

CASES = [
    (t.run_deduplicate_events, tables.DEDUPLICATE_EVENTS_SQL),
    (t.run_apply_retention, tables.RETENTION_SQL),
    (t.run_compact_tables, tables.COMPACT_SQL),
    (t.run_evolve_schema, tables.EVOLVE_SCHEMA_SQL),
]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert assert_same(job(spark, source), source, sql) > 0


def test_file_stats_add_up_to_table_rows(spark, odd):
    got = t.run_file_stats(spark, odd).collect()
    per_table = {}
    for r in got:
        per_table[r["table_name"]] = per_table.get(r["table_name"], 0) + r["row_count"]
        assert r["file_size"] == os.path.getsize(os.path.join(odd, r["file_name"]))
    for name in t.STORED_TABLES:
        _, rows = duckdb_rows(odd, f"select count(*) from {name}")
        assert per_table[name] == rows[0][0]


def test_verify_reports_missing_tables(spark, odd):
    rows = {r["table_name"]: r for r in t.run_verify_tables(spark, odd).collect()}
    assert rows["silver_user_behavior"]["status"] == "FAILED"
    assert rows["silver_user_behavior"]["row_count"] == -1
    assert rows["gold_daily_summary"]["table_exists"] is False
    assert rows["bronze_user_events"]["status"] == "SUCCESS"
    assert rows["topic_records"]["layer"] == "other"


def test_layer_presence_shares(spark, odd):
    shares = {r["layer"]: r for r in tables.layer_presence(t.run_verify_tables(spark, odd)).collect()}
    assert (shares["bronze"]["expected_tables"], shares["bronze"]["present_share"]) == (5, 1.0)
    assert (shares["silver"]["present_tables"], shares["gold"]["present_tables"]) == (0, 0)
    assert shares["other"]["present_share"] == 1.0


def test_convert_round_trip(spark, odd):
    rows = t.run_convert_parquet_tables(spark, odd).collect()
    assert len(rows) == 5
    for r in rows:
        assert r["status"] == "SUCCESS" and r["source_rows"] == r["table_rows"] > 0


def test_create_layer_tables_is_idempotent(spark, tiny):
    first = sorted(tuple(r) for r in t.run_create_layer_tables(spark, tiny).collect())
    second = sorted(tuple(r) for r in t.run_create_layer_tables(spark, tiny).collect())
    assert first == second
    assert len(first) == 20
