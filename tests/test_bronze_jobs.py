"""Dead letters, erasure and the star schema refresh."""

import pytest
from tessera.operators import dead_letters, erasure
from tessera.plans import commerce_jobs
from tests.helpers import assert_same


def test_dead_letter_reasons(spark):
    post = '"post_id": 1, "user_id": 2, "created_timestamp": "2025-06-01 10:00:00"'
    values = {  # messages made up for the test
        "none": None, "text": "hello", "cut": '{"post_id": 1', "list": "[1]", "more": '{"post_id": 1} x', "empty": "{}",
        "good": "{%s, \"title\": \"\", \"new\": 1}" % post, "no title": "{%s}" % post, "null title": "{%s, \"title\": null}" % post,
        "bad id": '{"post_id": "n/a", "user_id": 2, "title": "t"}'}
    records = spark.createDataFrame(
        [(k.encode(), v and v.encode(), "user-posts", 0, i, None, 0) for i, (k, v) in enumerate(values.items())],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    every = "created_timestamp,post_id,title,user_id"
    got = {bytes(r.key).decode(): (r.reason, r.null_fields) for r in dead_letters.dead_letters(records).collect()}
    assert got == {
        "none": ("no_value", every), "text": ("not_object", every), "cut": ("not_object", every), "list": ("not_object", every),
        "more": ("not_object", every), "empty": ("missing_field", every), "no title": ("missing_field", "title"),
        "null title": ("missing_field", "title"), "bad id": ("bad_field", "created_timestamp,post_id")}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_erasure_matches_cross_check_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert assert_same(commerce_jobs.run_erase_customers(spark, source), source, erasure.ERASE_CUSTOMERS_SQL) == 3


def test_nothing_is_left_to_erase_afterwards(spark, odd, tmp_path):
    frames = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in erasure.TABLES}
    first = erasure.erase_customers(frames, str(tmp_path / "first")).collect()
    kept = {name: spark.read.parquet(str(tmp_path / "first" / name)) for name in erasure.TABLES}
    again = erasure.erase_customers(kept, str(tmp_path / "again")).collect()
    assert sum(r.erased_rows for r in first) > 0 == sum(r.erased_rows for r in again)
