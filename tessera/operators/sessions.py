"""Gap-based sessionization of the click stream.

A window over raw events would put a dominant user's whole history into one
task. But events in one span as long as the allowed gap always share a session,
so events are first combined per user and span, within each task before the
shuffle. The window then sees one row per span, a number bounded by the time a
user is active, not by the user's event count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 30 * 60


def _cut(df: DataFrame, keys: list[str], start: str, end: str, gap_us: int) -> DataFrame:
    """Number runs of rows (ordered by ``start``) whose gap to the previous ``end`` is at most ``gap_us``."""
    w = Window.partitionBy(*keys).orderBy(start)
    prev_end = F.lag(end).over(w)
    brk = (prev_end.isNull() | ((F.col(start) - prev_end) > gap_us)).cast("int")
    return df.withColumn("_brk", brk).withColumn(
        "_run", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: a new session starts after more than ``gap_seconds`` of inactivity.

    A gap of exactly ``gap_seconds`` stays in the session. Event time alone
    decides; duplicates count as events.
    """
    gap_us = gap_seconds * 1_000_000
    e = events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "user_id", F.unix_micros("event_timestamp").alias("_t"),
        (F.col("event_type") == "view").alias("_view"))
    span = F.col("_t") - F.pmod(F.col("_t"), F.lit(max(gap_us, 1)))
    segments = e.groupBy("user_id", span.alias("_span")).agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count(F.lit(1)).alias("_n"),
        F.count_if("_view").alias("_v"))
    segments = _cut(segments, ["user_id"], "_s", "_e", gap_us)
    sessions = segments.groupBy("user_id", "_run").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n"), F.sum("_v").alias("_v"))
    start = F.timestamp_micros("_s")
    end = F.timestamp_micros("_e")
    return sessions.select(
        "user_id",
        start.alias("session_start"),
        end.alias("session_end"),
        ((F.col("_e") - F.col("_s")) / 1_000_000 / 60).alias("duration_minutes"),
        F.col("_n").cast("bigint").alias("event_count"),
        F.col("_v").cast("bigint").alias("page_views"),
        (F.col("_e") >= F.col("_s")).alias("is_valid_session"),
    )


USER_SESSIONS_SQL = """
with n as (
  select user_id, event_timestamp as t, event_type = 'view' as v,
         row_number() over (partition by user_id order by event_timestamp) as rn
  from bronze_user_events where user_id is not null and event_timestamp is not null
), e as (
  select *, lag(t) over (partition by user_id order by rn) as p from n
), b as (
  select *, sum(case when p is null or epoch_us(t) - epoch_us(p) > 1800000000 then 1 else 0 end)
              over (partition by user_id order by rn rows unbounded preceding) as s
  from e
)
select user_id, min(t) as session_start, max(t) as session_end,
       (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 / 60 as duration_minutes,
       count(*)::bigint as event_count, count(*) filter (where v)::bigint as page_views,
       max(t) >= min(t) as is_valid_session
from b group by user_id, s
"""
