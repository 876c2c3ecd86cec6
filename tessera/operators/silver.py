"""Bronze -> silver summaries.

Each function aggregates one bronze table (or two) into a silver table. All of
them are single hash aggregations with map-side partial aggregation, so a hot
key (one user or one service holding a large share of rows) is reduced inside
each input task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import band, int_key, safe_ratio, utc_date

NEW_USER_EVENT_LIMIT = 10  # fewer events than this make a user 'new'


def user_behavior(events: DataFrame) -> DataFrame:
    """Per user: event count, distinct products, last active date and segment.

    Distinct products count every non-NULL product id text over all event types.
    Spark plans the single distinct aggregate as a partial aggregation keyed by
    (user, product) followed by a per-user merge, so a dominant user never lands
    whole in one task.
    """
    agg = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("product_id").alias("unique_products_viewed"),
        F.max("event_timestamp").alias("_last_ts"),
    )
    return behavior_columns(agg)


def sketch_distinct(col: str, lg_config_k: int) -> F.Column:
    """Distinct non-NULL values of ``col`` estimated with a mergeable HLL sketch.

    The sketch keeps small sets as exact hash coupons and switches to HLL
    registers (relative error about 1.04 / sqrt(2 ** lg_config_k)) only for large
    sets, so small counts do not suffer register collisions. Values get a
    constant prefix because the sketch skips empty strings, which are values here.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col(col)), lg_config_k))


def approx_user_behavior(events: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """user_behavior with a sketch estimate of distinct products.

    The sketch is merged map-side, so no (user, product) pairs are shuffled;
    only one sketch per user and input task crosses the network.
    """
    agg = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        sketch_distinct("product_id", lg_config_k).alias("unique_products_viewed"),
        F.max("event_timestamp").alias("_last_ts"),
    )
    return behavior_columns(agg)


def behavior_columns(agg: DataFrame) -> DataFrame:
    return agg.select(
        "user_id",
        F.col("total_events").cast("bigint").alias("total_events"),
        F.col("unique_products_viewed").cast("bigint").alias("unique_products_viewed"),
        F.lit(0.0).alias("avg_session_duration"),
        utc_date("_last_ts").alias("last_activity_date"),
        F.when(F.col("total_events") < NEW_USER_EVENT_LIMIT, F.lit("new"))
        .otherwise(F.lit("engaged")).alias("user_segment"),
    )


def product_event_counts(events: DataFrame) -> DataFrame:
    """Views and purchases per product id parsed from the event's product text.

    Only exact 'view' and 'purchase' rows are read; the filter reaches the scan.
    """
    return (
        events.filter(F.col("event_type").isin("view", "purchase"))
        .select(int_key("product_id").alias("product_key"), "event_type")
        .filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count_if(F.col("event_type") == "view").alias("total_views"),
            F.count_if(F.col("event_type") == "purchase").alias("total_purchases"),
        )
    )


def product_analytics(products: DataFrame, events: DataFrame) -> DataFrame:
    """One row per product snapshot row with its views, purchases and conversion rate.

    Events are reduced to one row per product before the join, so the best
    sellers shared by most events cost nothing extra. The join keeps every
    snapshot row (no dedup) and fills missing counts with 0.
    """
    counts = product_event_counts(events)
    joined = products.join(counts, products["product_id"] == counts["product_key"], "left")
    views = F.coalesce(F.col("total_views"), F.lit(0)).cast("bigint")
    purchases = F.coalesce(F.col("total_purchases"), F.lit(0)).cast("bigint")
    return joined.select(
        products["product_id"],
        F.col("title").alias("product_name"),
        F.col("category"),
        F.col("price").alias("current_price"),
        F.col("rating_score").alias("avg_rating"),
        views.alias("total_views"),
        purchases.alias("total_purchases"),
        F.coalesce(safe_ratio(purchases, views), F.lit(0.0)).alias("conversion_rate"),
    )


def weather_impact(weather: DataFrame) -> DataFrame:
    """Per location and UTC observation date: temperature, delay band and impact score.

    The delay is the mean delay truncated toward zero; the impact score divides
    it by (temperature + 1) and is NULL at exactly -1 degrees.
    """
    agg = weather.groupBy("location_id", utc_date("observation_time").alias("date")).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("data_delay_hours").alias("_avg_delay"),
    )
    delay = F.col("_avg_delay").cast("int")
    return agg.select(
        "location_id",
        "date",
        "avg_temperature",
        delay.alias("delivery_delay_hours"),
        band("avg_temperature", [("<", 10, "cold"), ("<", 25, "moderate")], "hot").alias("weather_category"),
        (F.try_divide(delay.cast("double"), F.col("avg_temperature") + 1) * 100).alias("impact_score"),
    )


def _api_groups(logs: DataFrame, success_rate) -> DataFrame:
    return logs.groupBy("api_source", utc_date("call_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
        success_rate.alias("success_rate"),
        F.count_if(F.col("success_flag") == F.lit(False)).alias("error_count"),
    )


def api_performance(logs: DataFrame) -> DataFrame:
    """Per API source and UTC call date: calls, mean latency, success rate, errors, grade.

    The success rate is the share of true among non-NULL flags; the grade is
    'Good' at 0.9 or above, otherwise 'Poor' (also when the rate is NULL).
    """
    agg = _api_groups(logs, F.avg(F.col("success_flag").cast("int")))
    return agg.withColumn(
        "performance_grade", band("success_rate", [(">=", 0.9, "Good")], "Poor")
    )


def api_performance_graded(logs: DataFrame) -> DataFrame:
    """Like api_performance, but NULL flags count as failures and grades are A+/A/B/C."""
    rate = F.count_if(F.col("success_flag")) / F.count(F.lit(1))
    agg = _api_groups(logs, rate)
    return agg.withColumn(
        "performance_grade",
        band("success_rate", [(">=", 0.99, "A+"), (">=", 0.95, "A"), (">=", 0.90, "B")], "C"),
    )


def product_performance(products: DataFrame) -> DataFrame:
    """Per (product id, title, category, price): popularity, last update, price tier, rating band.

    Price is a grouping key but not an output column, so output rows may repeat.
    """
    agg = products.groupBy("product_id", "title", "category", "price").agg(
        F.avg("rating_score").alias("popularity_score"),
        F.max("ingestion_date").alias("last_updated"),
    )
    return agg.select(
        F.col("product_id").cast("string").alias("product_key"),
        F.col("title").alias("product_name"),
        F.upper("category").alias("category_std"),
        band("price", [("<", 50, "Low"), ("<", 200, "Medium")], "High").alias("price_tier"),
        "popularity_score",
        band("popularity_score", [(">=", 4.5, "Excellent"), (">=", 3.5, "Good")], "Average")
        .alias("quality_rating"),
        "last_updated",
    )


def approx_daily_active_users(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct active users per UTC event date from mergeable sketches.

    Only one sketch per date and input task is shuffled, whatever the number of
    users; ``lg_config_k`` 14 gives a relative error of about 0.8 percent.
    """
    return (
        events.filter(F.col("event_timestamp").isNotNull())
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(sketch_distinct("user_id", lg_config_k).cast("bigint").alias("active_users"))
    )


# Cross-check SQL (DuckDB) for the summaries above, over tables registered as views.
# Dates are UTC calendar dates; '_int_key' mirrors functions.int_key.
_INT_KEY_SQL = (
    "case when regexp_full_match({c}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') then "
    "try_cast(case when regexp_extract({c}, '^\\s*([+-]?\\d*)', 1) in ('', '+', '-') then '0' "
    "else regexp_extract({c}, '^\\s*([+-]?\\d*)', 1) end as integer) end"
)

USER_BEHAVIOR_SQL = """
select user_id,
       count(*)::bigint as total_events,
       count(distinct product_id)::bigint as unique_products_viewed,
       0.0::double as avg_session_duration,
       cast(timezone('UTC', max(event_timestamp)) as date) as last_activity_date,
       case when count(*) < 10 then 'new' else 'engaged' end as user_segment
from bronze_user_events
group by user_id
"""

PRODUCT_ANALYTICS_SQL = f"""
with counts as (
  select {_INT_KEY_SQL.format(c='product_id')} as pk,
         count(*) filter (where event_type = 'view') as v,
         count(*) filter (where event_type = 'purchase') as p
  from bronze_user_events
  where event_type in ('view', 'purchase')
  group by 1
)
select pr.product_id, pr.title as product_name, pr.category, pr.price as current_price,
       pr.rating_score as avg_rating,
       coalesce(c.v, 0)::bigint as total_views, coalesce(c.p, 0)::bigint as total_purchases,
       coalesce(coalesce(c.p, 0)::double / nullif(coalesce(c.v, 0), 0), 0.0) as conversion_rate
from bronze_products pr left join counts c on pr.product_id = c.pk
"""

WEATHER_IMPACT_SQL = """
with g as (
  select location_id, cast(timezone('UTC', observation_time) as date) as date,
         avg(temperature) as avg_temperature, trunc(avg(data_delay_hours))::int as delay
  from bronze_weather_data group by 1, 2
)
select location_id, date, avg_temperature, delay as delivery_delay_hours,
       case when avg_temperature < 10 then 'cold' when avg_temperature < 25 then 'moderate' else 'hot' end
         as weather_category,
       delay / nullif(avg_temperature + 1, 0) * 100 as impact_score
from g
"""

API_PERFORMANCE_SQL = """
select api_source, cast(timezone('UTC', call_timestamp) as date) as date,
       count(*)::bigint as total_calls,
       avg(response_time_ms) as avg_response_time_ms,
       avg(success_flag::int) as success_rate,
       count(*) filter (where success_flag = false)::bigint as error_count,
       case when avg(success_flag::int) >= 0.9 then 'Good' else 'Poor' end as performance_grade
from bronze_api_logs group by 1, 2
"""

API_PERFORMANCE_GRADED_SQL = """
with g as (
  select api_source, cast(timezone('UTC', call_timestamp) as date) as date,
         count(*)::bigint as total_calls, avg(response_time_ms) as avg_response_time_ms,
         (count(*) filter (where success_flag))::double / count(*) as success_rate,
         count(*) filter (where success_flag = false)::bigint as error_count
  from bronze_api_logs group by 1, 2
)
select *, case when success_rate >= 0.99 then 'A+' when success_rate >= 0.95 then 'A'
               when success_rate >= 0.90 then 'B' else 'C' end as performance_grade
from g
"""

PRODUCT_PERFORMANCE_SQL = """
with g as (
  select product_id, title, category, price, avg(rating_score) as popularity_score,
         max(ingestion_date) as last_updated
  from bronze_products group by 1, 2, 3, 4
)
select cast(product_id as varchar) as product_key, title as product_name, upper(category) as category_std,
       case when price < 50 then 'Low' when price < 200 then 'Medium' else 'High' end as price_tier,
       popularity_score,
       case when popularity_score >= 4.5 then 'Excellent' when popularity_score >= 3.5 then 'Good'
            else 'Average' end as quality_rating,
       last_updated
from g
"""
