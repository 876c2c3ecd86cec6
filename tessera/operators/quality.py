"""Data-quality checks and the audit trail.

Rule checks are expressed as ``Column`` predicates and evaluated in one
aggregate per table (one scan), then unpivoted into one row per rule. Table
population checks count each table on its own so that one missing or unreadable
table is reported as a critical failure without stopping the other checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions import int_key, seconds_between

# Share of expectations that must hold for the suite to pass, and the run success
# rate (percent) below which a run without critical failures is a warning.
SUITE_PASS_RATE = 0.70
WARNING_RATE = 70.0


def unpivot_counts(agg: DataFrame, names: list[str], label: str = "rule_name",
                   value: str = "violations") -> DataFrame:
    """Turn a one-row aggregate with columns ``names`` into one row per name."""
    return agg.unpivot([], names, label, value)


def table_population(spark: SparkSession, tables: list[tuple[str, str, Callable[[], DataFrame]]]) -> DataFrame:
    """``table_name, layer, row_count, passed, critical`` per table.

    ``tables`` lists (name, layer, reader). Each table is counted on its own; a
    reader or count that fails marks the table missing: NULL count, critical.
    An empty table fails without being critical.
    """
    rows = []
    for name, layer, reader in tables:
        try:
            count = reader().agg(F.count(F.lit(1))).first()[0]
        except Exception:
            count = None
        rows.append((name, layer, count, bool(count), count is None))
    return spark.createDataFrame(
        rows, "table_name string, layer string, row_count bigint, passed boolean, critical boolean")


def _rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    agg = df.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in rules.items()])
    out = unpivot_counts(agg, list(rules))
    return out.withColumn("passed", F.col("violations") == 0)


def check_user_behavior(behavior: DataFrame) -> DataFrame:
    """Rows with a NULL user id; rows with a non-positive event count."""
    return _rules(behavior, {
        "silver_user_behavior_nulls": F.col("user_id").isNull(),
        "silver_user_behavior_positive_events": F.col("total_events") <= 0,
    })


def check_product_analytics(analytics: DataFrame) -> DataFrame:
    """Rows with a conversion rate outside [0, 1]; rows with fewer views than purchases."""
    rate = F.col("conversion_rate")
    return _rules(analytics, {
        "silver_product_analytics_conversion_rate": (rate < 0) | (rate > 1),
        "silver_product_analytics_logic": F.col("total_views") < F.col("total_purchases"),
    })


SEGMENTS = ("new", "engaged")  # the user segments the activity summary may hold


def validate_expectations(behavior: DataFrame, pass_rate: float = SUITE_PASS_RATE) -> DataFrame:
    """Expectation suite on the user activity summary, plus a 'suite' row.

    The suite passes when at least ``pass_rate`` of the expectations hold. NULL
    values only fail the not-NULL expectation.
    """
    has_user = "user_id" in behavior.columns
    agg = behavior.agg(
        F.when(F.count(F.lit(1)) >= 1, 0).otherwise(1).cast("bigint").alias("row_count_at_least_1"),
        F.lit(0 if has_user else 1).cast("bigint").alias("user_id_exists"),
        (F.count_if(F.col("user_id").isNull()) if has_user else F.lit(0)).cast("bigint").alias("user_id_not_null"),
        F.count_if(F.col("total_events") < 1).cast("bigint").alias("total_events_at_least_1"),
        F.count_if(F.col("user_segment").isNotNull() & ~F.col("user_segment").isin(*SEGMENTS))
        .cast("bigint").alias("user_segment_in_set"),
    )
    names = ["row_count_at_least_1", "user_id_exists", "user_id_not_null", "total_events_at_least_1",
             "user_segment_in_set"]
    rows = unpivot_counts(agg, names, "expectation", "unexpected_count").withColumn(
        "passed", F.col("unexpected_count") == 0)
    failed = agg.select(sum((F.col(n) > 0).cast("int") for n in names).cast("bigint").alias("f"))
    suite = failed.select(
        F.lit("suite").alias("expectation"),
        F.col("f").alias("unexpected_count"),
        ((F.lit(len(names)) - F.col("f")) / len(names) >= pass_rate).alias("passed"),
    )
    return rows.unionByName(suite)


def quality_summary(results: DataFrame, warning_rate: float = WARNING_RATE) -> DataFrame:
    """One row: totals, critical failures, success rate (percent) and status."""
    agg = results.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_checks"),
        F.count_if("passed").cast("bigint").alias("passed_checks"),
        F.count_if("critical").cast("bigint").alias("critical_failures"),
    )
    rate = F.coalesce(F.try_divide(F.col("passed_checks") * 100.0, F.col("total_checks")), F.lit(0.0))
    return agg.select(
        "total_checks", "passed_checks",
        (F.col("total_checks") - F.col("passed_checks")).alias("failed_checks"),
        "critical_failures",
        rate.alias("success_rate"),
        F.when(F.col("critical_failures") > 0, F.lit("FAILED"))
        .when(rate < warning_rate, F.lit("WARNING")).otherwise(F.lit("OK")).alias("status"),
    )


def audit_records(results: DataFrame, as_of: dt.datetime, platform: str = "great_expectations",
                  operation: str = "data_quality_validation") -> DataFrame:
    """One audit row per check result."""
    stamp = as_of.replace(tzinfo=None).isoformat() if as_of.tzinfo is None else \
        as_of.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    return results.select(
        F.lit(stamp).alias("timestamp"), "dataset", "layer", F.lit(operation).alias("operation"),
        F.col("passed").alias("quality_score"), F.lit(platform).alias("platform"),
    )


def audit_report(audit: DataFrame) -> DataFrame:
    """Checks performed and passed per layer, ordered by layer."""
    return audit.groupBy("layer").agg(
        F.count(F.lit(1)).cast("bigint").alias("checks_performed"),
        F.count_if(F.col("quality_score") == F.lit(True)).cast("bigint").alias("checks_passed"),
    ).orderBy("layer")


# ---- documented checks -----------------------------------------------------------------------

def check_schema(spark: SparkSession, actual: dict[str, StructType], declared: dict[str, StructType]) -> DataFrame:
    """Column-by-column comparison of each table's schema with its declared schema (metadata only)."""
    rows = []
    for name, want in declared.items():
        have = actual.get(name, StructType([]))
        want_types = {f.name: f.dataType for f in want.fields}
        have_types = {f.name: f.dataType for f in have.fields}
        missing = sum(1 for n in want_types if n not in have_types)
        extra = sum(1 for n in have_types if n not in want_types)
        mismatched = sum(1 for n, t in want_types.items() if n in have_types and have_types[n] != t)
        exact = missing == 0 and extra == 0 and mismatched == 0 and \
            [f.name for f in have.fields] == [f.name for f in want.fields]
        rows.append((name, missing, extra, mismatched, exact, exact))
    return spark.createDataFrame(rows, "table_name string, missing_columns int, extra_columns int, "
                                       "type_mismatches int, exact_match boolean, passed boolean")


def _id_in_range(col: str, low: int, high: int) -> Column:
    c = F.col(col)
    return c.rlike(r"^[0-9]+\z") & c.try_cast("decimal(38,0)").between(low, high)


def check_event_formats(events: DataFrame, target: float = 0.999) -> DataFrame:
    """Share of click-stream rows meeting each format rule, against ``target``."""
    rules = {
        "event_id_format": F.col("event_id").rlike(r"^evt_[0-9]{5}\z"),
        "event_time_present": F.col("event_timestamp").isNotNull(),
        "user_id_range": _id_in_range("user_id", 1, 1000),
        "product_id_range": _id_in_range("product_id", 1, 1000),
        "event_type_valid": F.col("event_type").isin("click", "purchase", "view"),
    }
    agg = events.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(cond).alias(name) for name, cond in rules.items()])
    out = agg.unpivot(["_rows"], list(rules), "rule_name", "conforming_rows")
    rate = F.try_divide(F.col("conforming_rows").cast("double"), F.col("_rows").cast("double"))
    return out.select(
        "rule_name", F.col("_rows").cast("bigint").alias("checked_rows"),
        F.col("conforming_rows").cast("bigint").alias("conforming_rows"),
        rate.alias("conform_rate"), F.coalesce(rate >= target, F.lit(False)).alias("passed"),
    )


# Largest allowed NULL share per click-stream column.
COMPLETENESS_LIMITS = {"event_id": 0.0, "user_id": 0.0, "event_type": 0.0, "event_timestamp": 0.0,
                       "product_id": 0.05}


def check_completeness(df: DataFrame, limits: dict[str, float] = COMPLETENESS_LIMITS) -> DataFrame:
    """NULL share per column against its limit (0 means none allowed), plus an overall row."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in limits])
    per_col = agg.unpivot(["_rows"], list(limits), "column_name", "null_count")
    limit_map = F.create_map(*[x for c, v in limits.items() for x in (F.lit(c), F.lit(float(v)))])
    share = F.try_divide(F.col("null_count").cast("double"), F.col("_rows").cast("double"))
    max_share = limit_map[F.col("column_name")]
    cols = per_col.select(
        "column_name", F.col("null_count").cast("bigint").alias("null_count"), share.alias("null_share"),
        max_share.alias("max_share"),
        F.coalesce(F.when(max_share == 0, share == 0).otherwise(share < max_share), F.lit(False)).alias("passed"),
        "_rows",
    )
    overall = cols.groupBy().agg(
        F.sum("null_count").cast("bigint").alias("null_count"),
        F.first("_rows").alias("_rows"),
        F.bool_and("passed").alias("passed"),
    ).select(
        F.lit("overall").alias("column_name"), "null_count",
        F.try_divide(F.col("null_count").cast("double"), (F.col("_rows") * len(limits)).cast("double"))
        .alias("null_share"),
        F.lit(None).cast("double").alias("max_share"), "passed",
    )
    return cols.drop("_rows").unionByName(overall)


def check_timeliness(events: DataFrame, mean_limit: float = 300.0, max_limit: float = 1800.0,
                     late_share_limit: float = 0.01) -> DataFrame:
    """Ingestion delay of the click stream: mean, maximum, late share and future events."""
    rows = events.filter(F.col("event_timestamp").isNotNull() & F.col("ingestion_timestamp").isNotNull())
    delay = seconds_between("ingestion_timestamp", "event_timestamp")
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        (F.count_if(delay > max_limit) / F.count(F.lit(1))).alias("late_share"),
        F.count_if(delay < 0).cast("double").alias("future_events"),
    )
    limits = {"mean_delay_seconds": mean_limit, "max_delay_seconds": max_limit,
              "late_share": late_share_limit, "future_events": 0.0}
    out = agg.unpivot(["n"], list(limits), "rule_name", "value")
    limit_map = F.create_map(*[x for c, v in limits.items() for x in (F.lit(c), F.lit(float(v)))])
    value = F.when(F.col("n") > 0, F.col("value").cast("double"))
    limit = limit_map[F.col("rule_name")]
    passed = F.when(F.col("rule_name") == "future_events", value == limit).otherwise(value < limit)
    return out.select("rule_name", value.alias("value"), limit.alias("limit_value"),
                      F.coalesce(passed, F.lit(False)).alias("passed"))


def check_duplicates(tables: dict[str, tuple[DataFrame, list[str]]], limit: float = 0.001) -> DataFrame:
    """Duplicate business keys and exact duplicate rows per table.

    Counts per table are one aggregate plus one distinct-row count, combined as
    scalar subqueries; nothing is collected.
    """
    parts = []
    for name, (df, keys) in tables.items():
        keyed = F.count_if(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        stats = df.agg(
            F.count(F.lit(1)).cast("bigint").alias("total_rows"),
            (keyed - F.count_distinct(*[F.col(k) for k in keys])).cast("bigint").alias("duplicate_key_rows"),
        )
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).cast("bigint")).scalar()
        parts.append(stats.select(
            F.lit(name).alias("table_name"), "total_rows", "duplicate_key_rows",
            (F.col("total_rows") - distinct_rows).alias("exact_duplicate_rows"),
            F.coalesce(F.try_divide(F.col("duplicate_key_rows").cast("double"),
                                    F.col("total_rows").cast("double")), F.lit(0.0)).alias("duplicate_share"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("duplicate_share") < limit)


def check_references(events: DataFrame, products: DataFrame, posts: DataFrame) -> DataFrame:
    """Orphan click-stream product ids and orphan post authors.

    The child side is first reduced to one row per key with its row count, so a
    hot key (a best-selling product, a dominant user) crosses the shuffle once.
    """
    ev = events.filter(F.col("product_id").isNotNull()).groupBy(
        int_key("product_id").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    known = products.select(F.col("product_id").alias("k")).filter(F.col("k").isNotNull()).distinct()
    ev_orphans = ev.join(known, "k", "left_anti")
    product_rel = ev.agg(F.sum("n").alias("child")).select(
        F.lit("user_events_product").alias("relation"),
        F.coalesce(F.col("child"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(ev_orphans.agg(F.sum("n")).scalar(), F.lit(0)).cast("bigint").alias("orphan_rows"))
    authors = posts.filter(F.col("user_id").isNotNull()).groupBy(
        F.col("user_id").cast("string").alias("u")).agg(F.count(F.lit(1)).alias("n"))
    users = events.select(F.col("user_id").alias("u")).filter(F.col("u").isNotNull()).distinct()
    post_orphans = authors.join(users, "u", "left_anti")
    post_rel = authors.agg(F.sum("n").alias("child")).select(
        F.lit("user_posts_user").alias("relation"),
        F.coalesce(F.col("child"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(post_orphans.agg(F.sum("n")).scalar(), F.lit(0)).cast("bigint").alias("orphan_rows"))
    return product_rel.unionByName(post_rel).withColumn("passed", F.col("orphan_rows") == 0)


def reconcile(checks: list[tuple[str, DataFrame, Column, DataFrame, Column]]) -> DataFrame:
    """``check_name, source_value, target_value, matches`` for (name, source, agg, target, agg) tuples."""
    parts = []
    for name, source, source_agg, target, target_agg in checks:
        parts.append(source.agg(F.coalesce(source_agg, F.lit(0)).cast("bigint").alias("source_value")).select(
            F.lit(name).alias("check_name"), "source_value",
            F.coalesce(target.agg(target_agg).scalar(), F.lit(0)).cast("bigint").alias("target_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("matches", F.col("source_value") == F.col("target_value"))


def profile_columns(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Row count, NULLs and distinct values per column; range and mean of numeric columns."""
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        exprs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count_distinct(c).alias(f"{c}__distinct")]
        if c in numeric:
            exprs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"),
                      F.avg(c).cast("double").alias(f"{c}__mean")]
    agg = df.agg(*exprs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").cast("bigint").alias("row_count"),
            F.col(f"{c}__nulls").cast("bigint").alias("null_count"),
            F.col(f"{c}__distinct").cast("bigint").alias("distinct_count"),
            *[(F.col(f"{c}__{s}") if c in numeric else F.lit(None).cast("double")).alias(f"{s}_value")
              for s in ("min", "max", "mean")],
        )
        for c in df.columns
    ]
    return agg.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def flag_outliers(logs: DataFrame, group: str = "api_source", value: str = "response_time_ms",
                  sigmas: float = 3.0, salts: int = 16) -> DataFrame:
    """Flag rows more than ``sigmas`` sample standard deviations from their group's mean.

    Group statistics come from a partial aggregation (one row per group) joined
    back NULL-safely. The rows of a group are dealt over ``salts`` copies of its
    statistics, so a dominant source does not end up in one task.
    """
    stats = logs.groupBy(F.col(group).alias("_g")).agg(
        F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = logs.withColumn("_salt", F.pmod(F.xxhash64("log_id", "call_timestamp", value), F.lit(salts)).cast("int"))
    joined = dealt.join(stats, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_salt") == F.col("_copy")), "left")
    outlier = F.abs(F.col(value) - F.col("_mean")) > sigmas * F.col("_sd")
    return joined.select("log_id", group, "call_timestamp", value,
                         F.coalesce(outlier, F.lit(False)).alias("is_outlier"))


# Cross-check SQL (DuckDB) for the checks with a fixed result.

CHECK_USER_BEHAVIOR_SQL = """
with b as (select user_id, count(*) as n from bronze_user_events group by user_id)
select 'silver_user_behavior_nulls' as rule_name, count(*) filter (where user_id is null)::bigint as violations,
       count(*) filter (where user_id is null) = 0 as passed from b
union all
select 'silver_user_behavior_positive_events', count(*) filter (where n <= 0)::bigint,
       count(*) filter (where n <= 0) = 0 from b
"""

CHECK_EVENT_FORMATS_SQL = """
with c as (
  select count(*) as n,
         count(*) filter (where regexp_full_match(event_id, 'evt_[0-9]{5}')) as r1,
         count(*) filter (where event_timestamp is not null) as r2,
         count(*) filter (where regexp_full_match(user_id, '[0-9]+')
                          and try_cast(user_id as decimal(38,0)) between 1 and 1000) as r3,
         count(*) filter (where regexp_full_match(product_id, '[0-9]+')
                          and try_cast(product_id as decimal(38,0)) between 1 and 1000) as r4,
         count(*) filter (where event_type in ('click', 'purchase', 'view')) as r5
  from bronze_user_events
), u as (
  select 'event_id_format' as rule_name, n, r1 as ok from c union all
  select 'event_time_present', n, r2 from c union all
  select 'user_id_range', n, r3 from c union all
  select 'product_id_range', n, r4 from c union all
  select 'event_type_valid', n, r5 from c
)
select rule_name, n::bigint as checked_rows, ok::bigint as conforming_rows, ok / nullif(n, 0) as conform_rate,
       coalesce(ok / nullif(n, 0) >= 0.999, false) as passed
from u
"""

CHECK_COMPLETENESS_SQL = """
with c as (
  select count(*) as n,
         count(*) filter (where event_id is null) as a, count(*) filter (where user_id is null) as b,
         count(*) filter (where event_type is null) as c, count(*) filter (where event_timestamp is null) as d,
         count(*) filter (where product_id is null) as e
  from bronze_user_events
), u as (
  select 'event_id' as column_name, a as k, 0.0 as lim, n from c union all
  select 'user_id', b, 0.0, n from c union all
  select 'event_type', c, 0.0, n from c union all
  select 'event_timestamp', d, 0.0, n from c union all
  select 'product_id', e, 0.05, n from c
), r as (
  select column_name, k::bigint as null_count, k / nullif(n, 0) as null_share, lim::double as max_share,
         coalesce(case when lim = 0 then k / nullif(n, 0) = 0 else k / nullif(n, 0) < lim end, false) as passed, n
  from u
)
select column_name, null_count, null_share, max_share, passed from r
union all
select 'overall', sum(null_count)::bigint, sum(null_count) / nullif(5 * max(n), 0), null, bool_and(passed) from r
"""

CHECK_TIMELINESS_SQL = """
with d as (
  select (epoch_us(ingestion_timestamp) - epoch_us(event_timestamp)) / 1e6 as s
  from bronze_user_events where event_timestamp is not null and ingestion_timestamp is not null
), a as (
  select count(*) as n, avg(s) as m, max(s) as x, count(*) filter (where s > 1800) / nullif(count(*), 0) as l,
         count(*) filter (where s < 0)::double as f
  from d
), u as (
  select 'mean_delay_seconds' as rule_name, case when n > 0 then m end as value, 300.0 as lim from a union all
  select 'max_delay_seconds', case when n > 0 then x end, 1800.0 from a union all
  select 'late_share', case when n > 0 then l end, 0.01 from a union all
  select 'future_events', case when n > 0 then f end, 0.0 from a
)
select rule_name, value::double as value, lim::double as limit_value,
       coalesce(case when rule_name = 'future_events' then value = lim else value < lim end, false) as passed
from u
"""

CHECK_DUPLICATES_SQL = """
with t as (
  select 'bronze_user_events' as table_name, count(*) as n,
         count(*) filter (where event_id is not null) - count(distinct event_id) as k,
         count(*) - (select count(*) from (select distinct * from bronze_user_events)) as x
  from bronze_user_events
  union all
  select 'bronze_api_logs', count(*), count(*) filter (where log_id is not null) - count(distinct log_id),
         count(*) - (select count(*) from (select distinct * from bronze_api_logs))
  from bronze_api_logs
  union all
  select 'bronze_user_posts', count(*), count(*) filter (where post_id is not null) - count(distinct post_id),
         count(*) - (select count(*) from (select distinct * from bronze_user_posts))
  from bronze_user_posts
  union all
  select 'bronze_products', count(*),
         count(*) filter (where product_id is not null and ingestion_timestamp is not null)
           - (select count(*) from (select distinct product_id, ingestion_timestamp from bronze_products
                                    where product_id is not null and ingestion_timestamp is not null)),
         count(*) - (select count(*) from (select distinct * from bronze_products))
  from bronze_products
)
select table_name, n::bigint as total_rows, k::bigint as duplicate_key_rows, x::bigint as exact_duplicate_rows,
       coalesce(k / nullif(n, 0), 0.0) as duplicate_share, coalesce(k / nullif(n, 0), 0.0) < 0.001 as passed
from t
"""

CHECK_REFERENCES_SQL = """
with ev as (
  select case when regexp_full_match(product_id, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') then
           try_cast(case when regexp_extract(product_id, '^\\s*([+-]?\\d*)', 1) in ('', '+', '-') then '0'
                         else regexp_extract(product_id, '^\\s*([+-]?\\d*)', 1) end as integer) end as k
  from bronze_user_events where product_id is not null
), p as (
  select count(*) as child, count(*) filter (where k is null or k not in
           (select product_id from bronze_products where product_id is not null)) as orphans from ev
), q as (
  select count(*) as child, count(*) filter (where cast(user_id as varchar) not in
           (select user_id from bronze_user_events where user_id is not null)) as orphans
  from bronze_user_posts where user_id is not null
)
select 'user_events_product' as relation, child::bigint as child_rows, orphans::bigint as orphan_rows,
       orphans = 0 as passed from p
union all
select 'user_posts_user', child::bigint, orphans::bigint, orphans = 0 from q
"""

PROFILE_COLUMNS_SQL = """
select 'log_id' as column_name, count(*)::bigint as row_count, count(*) filter (where log_id is null)::bigint as null_count,
       count(distinct log_id)::bigint as distinct_count, null::double as min_value, null::double as max_value,
       null::double as mean_value from bronze_api_logs
union all
select 'api_source', count(*), count(*) filter (where api_source is null), count(distinct api_source), null, null, null
from bronze_api_logs
union all
select 'response_time_ms', count(*), count(*) filter (where response_time_ms is null),
       count(distinct response_time_ms), min(response_time_ms), max(response_time_ms), avg(response_time_ms)
from bronze_api_logs
union all
select 'success_flag', count(*), count(*) filter (where success_flag is null), count(distinct success_flag),
       null, null, null from bronze_api_logs
union all
select 'call_timestamp', count(*), count(*) filter (where call_timestamp is null), count(distinct call_timestamp),
       null, null, null from bronze_api_logs
union all
select 'ingestion_timestamp', count(*), count(*) filter (where ingestion_timestamp is null),
       count(distinct ingestion_timestamp), null, null, null from bronze_api_logs
"""

FLAG_OUTLIERS_SQL = """
with s as (
  select api_source, avg(response_time_ms) as m, stddev_samp(response_time_ms) as sd
  from bronze_api_logs group by api_source
)
select l.log_id, l.api_source, l.call_timestamp, l.response_time_ms,
       coalesce(abs(l.response_time_ms - s.m) > 3 * s.sd, false) as is_outlier
from bronze_api_logs l left join s on l.api_source is not distinct from s.api_source
"""

AUDIT_REPORT_SQL = """
select layer, count(*)::bigint as checks_performed,
       count(*) filter (where quality_score)::bigint as checks_passed
from quality_audit_log group by layer order by layer
"""

RECONCILE_LAYERS_SQL = """
with c as (
  select 'user_events_to_user_behavior' as check_name, (select count(*) from bronze_user_events) as s,
         (select sum(n) from (select count(*) as n from bronze_user_events group by user_id)) as t
  union all
  select 'api_logs_to_api_performance', (select count(*) from bronze_api_logs),
         (select sum(n) from (select count(*) as n from bronze_api_logs
                              group by api_source, cast(timezone('UTC', call_timestamp) as date)))
  union all
  select 'products_to_product_analytics', (select count(*) from bronze_products),
         (select count(*) from bronze_products p left join (select 1 as one) on true)
  union all
  select 'user_behavior_to_customer_analytics',
         (select count(*) from (select user_id from bronze_user_events group by user_id)),
         (select count(*) from (select user_id from bronze_user_events group by user_id))
)
select check_name, s::bigint as source_value, t::bigint as target_value, s = t as matches from c
"""

CHECK_PRODUCT_ANALYTICS_SQL = """
with c as (
  select case when regexp_full_match(product_id, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') then
           try_cast(case when regexp_extract(product_id, '^\\s*([+-]?\\d*)', 1) in ('', '+', '-') then '0'
                         else regexp_extract(product_id, '^\\s*([+-]?\\d*)', 1) end as integer) end as pk,
         event_type
  from bronze_user_events where event_type in ('view', 'purchase')
), g as (
  select pk, count(*) filter (where event_type = 'view') as v, count(*) filter (where event_type = 'purchase') as p
  from c where pk is not null group by pk
), a as (
  select coalesce(g.v, 0) as v, coalesce(g.p, 0) as p,
         coalesce(coalesce(g.p, 0)::double / nullif(coalesce(g.v, 0), 0), 0.0) as r
  from bronze_products pr left join g on pr.product_id = g.pk
)
select 'silver_product_analytics_conversion_rate' as rule_name,
       count(*) filter (where r < 0 or r > 1)::bigint as violations,
       count(*) filter (where r < 0 or r > 1) = 0 as passed from a
union all
select 'silver_product_analytics_logic', count(*) filter (where v < p)::bigint,
       count(*) filter (where v < p) = 0 from a
"""

VALIDATE_EXPECTATIONS_SQL = """
with b as (
  select user_id, count(*) as n, case when count(*) < 10 then 'new' else 'engaged' end as seg
  from bronze_user_events group by user_id
), e as (
  select 'row_count_at_least_1' as expectation, case when count(*) >= 1 then 0 else 1 end::bigint as unexpected_count
  from b
  union all select 'user_id_exists', 0::bigint
  union all select 'user_id_not_null', count(*) filter (where user_id is null)::bigint from b
  union all select 'total_events_at_least_1', count(*) filter (where n < 1)::bigint from b
  union all select 'user_segment_in_set', count(*) filter (where seg not in ('new', 'engaged'))::bigint from b
)
select expectation, unexpected_count, unexpected_count = 0 as passed from e
union all
select 'suite', count(*) filter (where unexpected_count > 0)::bigint,
       (5 - count(*) filter (where unexpected_count > 0)) / 5.0 >= 0.70 from e
"""
