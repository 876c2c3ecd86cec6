"""Sales, cohorts, customer scores and funnels from the cleaned click stream.

All functions take the events that :func:`tessera.operators.cleaning.clean_events` returns. One purchase is one
unit of its product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import safe_ratio, utc_date
from tessera.operators.cleaning import CLEAN_EVENTS_SQL
from tessera.operators.dims import DIM_PRODUCT_SQL
from tessera.operators.joins import spread_join
from tessera.operators.ranking import global_row_number

LEVELS = 5


def category_name(category: Column | str) -> Column:
    """A category without surrounding spaces and in upper case, so that spelling variants are one group."""
    return F.upper(F.trim(category))


def price_periods(products: DataFrame) -> DataFrame:
    """When each product price was valid: ``product_id, price, category, valid_from, valid_to``.

    A snapshot holds from its ingestion until the next one; the earliest also covers all time before it.
    Snapshots without a positive price do not count. Of several at one instant the greatest price counts,
    then the greatest category.
    """
    usable = products.where("product_id is not null and ingestion_timestamp is not null and price > 0 and not isnan(price)")
    moments = usable.groupBy("product_id", "ingestion_timestamp").agg(F.max(F.struct("price", "category")).alias("s"))
    in_time = Window.partitionBy("product_id").orderBy("ingestion_timestamp")
    return moments.select(
        "product_id", "s.price", "s.category",
        F.when(F.lag("ingestion_timestamp").over(in_time).isNotNull(), F.col("ingestion_timestamp")).alias("valid_from"),
        F.lead("ingestion_timestamp").over(in_time).alias("valid_to"))


def priced_purchases(events: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase with the price and category valid when it was made, both NULL if its product has none."""
    purchases = events.where("event_type = 'purchase'").select("event_id", "user_id", "product_id", "event_timestamp")
    valid = F.expr("(valid_from is null or valid_from <= event_timestamp) and (valid_to is null or event_timestamp < valid_to)")
    # Copied for every salt, the prices need far more memory than Spark expects: a merge join never holds them all.
    prices = price_periods(products).hint("merge")
    return spread_join(purchases, prices, ["product_id"], ["event_id"], condition=valid).drop("valid_from", "valid_to")


def category_sales(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC day and product category; purchases without a price have no category."""
    return purchases.groupBy(utc_date("event_timestamp").alias("sales_date"), category_name("category").alias("category")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(F.col("price").isNull()).alias("unpriced_purchases"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))


def customer_cohorts(events: DataFrame) -> DataFrame:
    """How many customers of each weekly cohort are active in every later week (weeks start on Monday, in UTC)."""
    weeks = events.select("user_id", F.to_date(F.date_trunc("week", "event_timestamp")).alias("week")).distinct()
    since = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = since.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # Every customer is active in the week that names the cohort.
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "week_number", size.alias("cohort_size"), "active_customers",
                         (F.col("active_customers") / size).alias("retention_rate"))


def declining_customers(events: DataFrame, as_of: str, weeks: int = 3) -> DataFrame:
    """Customers whose last week before ``as_of`` (a UTC date) had at most half the events of their usual week.

    The usual week is the mean of up to ``weeks`` weeks before the last one, from the customer's first active week
    among them. Customers without events in those weeks have no usual week and are left out.
    """
    days_ago = F.date_diff(F.lit(as_of).cast("date"), utc_date("event_timestamp"))
    recent = events.select("user_id", "event_timestamp", F.floor((days_ago - 1) / 7).alias("_week")).where(
        F.col("_week").between(0, weeks))
    per_user = recent.groupBy("user_id").agg(
        F.count_if(F.col("_week") == 0).alias("recent_events"),
        safe_ratio(F.count_if(F.col("_week") > 0), F.max("_week")).alias("usual_events"),
        F.max("event_timestamp").alias("last_event"))
    return per_user.where(F.col("recent_events") * 2 <= F.col("usual_events")).select(
        "user_id", "recent_events", "usual_events", (F.col("recent_events") / F.col("usual_events") - 1).alias("change"),
        "last_event")


def level_bounds(customers: DataFrame, value: str, total: int) -> list:
    """The values that a customer must exceed to reach level 2, 3, ... ``LEVELS``.

    A level counts the customers with a smaller value, so its bound is the value at a fixed place of the
    sorted column: ``LEVELS - 1`` rows, whatever the number of customers. The id is part of the order so that
    a value that many customers share is sorted by several tasks.
    """
    places = [-(-level * total // LEVELS) for level in range(1, LEVELS)]
    placed = global_row_number(customers.select(value, "user_id"), [F.col(value), F.col("user_id")], "place").where(F.col("place").isin(places))
    found = {row["place"]: row[value] for row in placed.collect()}
    return [found[place] for place in places]


def customer_segments(purchases: DataFrame, as_of: str) -> DataFrame:
    """Recency, frequency and value of every buyer, each scored from 1 to 5 relative to all other buyers.

    A score is 1 plus the whole part of five times the share of buyers who do worse; equal values score
    the same. ``as_of`` is the date from which recency is measured.
    """
    buyers = purchases.groupBy("user_id").agg(
        F.date_diff(F.lit(as_of).cast("date"), F.max(utc_date("event_timestamp"))).alias("recency_days"),
        F.count(F.lit(1)).alias("purchases"), F.round(F.coalesce(F.sum("price"), F.lit(0.0)), 2).alias("total_spent"))
    ranked = buyers.withColumn("freshness", -F.col("recency_days")).checkpoint()
    total = ranked.count()
    if not total:
        none = F.lit(1).alias
        return buyers.select("*", none("recency_score"), none("frequency_score"), none("monetary_score"))

    def score(value: str) -> Column:
        return reduce(Column.__add__, [(F.col(value) > bound).cast("int") for bound in level_bounds(ranked, value, total)], F.lit(1))

    return ranked.select(*buyers.columns, score("freshness").alias("recency_score"),
                         score("purchases").alias("frequency_score"), score("total_spent").alias("monetary_score"))


def purchase_funnel(events: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product category, how many journeys go from a view to a later click and on to a later purchase.

    A journey is one customer and one product with a view. Clicks before the first view do not count, nor
    do purchases before the first click that counts.
    """
    journey = ["user_id", "product_id"]
    time_of = lambda kind: F.when(F.col("event_type") == kind, F.col("event_timestamp"))
    steps = events.where("product_id is not null").groupBy(*journey).agg(
        F.min(time_of("view")).alias("first_view"), F.min(time_of("click")).alias("first_click"),
        F.max(time_of("click")).alias("last_click"), F.max(time_of("purchase")).alias("last_purchase")
    ).where("first_view is not null")
    # The first click usually follows the first view. Only where it does not are the clicks read again.
    late = steps.where("first_click < first_view and last_click >= first_view").select(*journey, F.col("first_view").alias("seen"))
    clicks = events.where("event_type = 'click' and product_id is not null").select("event_id", "event_timestamp", *journey)
    again = spread_join(clicks, late, journey, ["event_id"], "inner", F.expr("event_timestamp >= seen")).groupBy(*journey).agg(
        F.min("event_timestamp").alias("later_click"))
    reached = steps.join(again, journey, "left").withColumn(
        "click", F.when(F.col("first_click") >= F.col("first_view"), F.col("first_click")).otherwise(F.col("later_click")))
    per_product = reached.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("viewed"), F.count("click").alias("clicked"),
        F.count_if(F.col("last_purchase") >= F.col("click")).alias("purchased"))
    categories = dim_product.select("product_id", category_name("category").alias("category"))
    counts = per_product.join(categories, "product_id", "left").groupBy("category").agg(
        *[F.sum(c).alias(c) for c in ("viewed", "clicked", "purchased")])
    return counts.select("*", (F.col("clicked") / F.col("viewed")).alias("click_rate"),
                         F.try_divide("purchased", "clicked").alias("purchase_rate"))


# Cross-check SQL (DuckDB).
PRICED_PURCHASES_SQL = f"""
select e.event_id, e.user_id, e.event_timestamp,
       case when a.price is not null then a.price else b.price end as price,
       case when a.price is not null then a.category else b.category end as category
from (select * from ({CLEAN_EVENTS_SQL}) where event_type = 'purchase') e
left join lateral (
  select price, category from bronze_products p
  where p.product_id = e.product_id and price > 0 and not isnan(price) and p.ingestion_timestamp <= e.event_timestamp
  order by p.ingestion_timestamp desc, price desc, category desc nulls last limit 1) a on true
left join lateral (
  select price, category from bronze_products p
  where p.product_id = e.product_id and price > 0 and not isnan(price)
  order by p.ingestion_timestamp, price desc, category desc nulls last limit 1) b on true
"""

CATEGORY_SALES_SQL = f"""
select cast(timezone('UTC', event_timestamp) as date) as sales_date, upper(trim(category, ' ')) as category,
       count(*) as purchases, count(*) filter (price is null) as unpriced_purchases, coalesce(sum(price), 0.0) as revenue
from ({PRICED_PURCHASES_SQL}) group by 1, 2
"""

CUSTOMER_COHORTS_SQL = f"""
with w as (
  select distinct user_id, cast(date_trunc('week', timezone('UTC', event_timestamp)) as date) as week from ({CLEAN_EVENTS_SQL})
), c as (select user_id, min(week) as cohort_week from w group by 1),
s as (select cohort_week, count(*) as cohort_size from c group by 1)
select cohort_week, ((week - cohort_week) // 7)::int as week_number, any_value(cohort_size) as cohort_size,
       count(*) as active_customers, count(*) / any_value(cohort_size) as retention_rate
from w join c using (user_id) join s using (cohort_week) group by 1, 2
"""

DECLINING_CUSTOMERS_SQL = f"""
with e as (
  select user_id, event_timestamp, date '2025-07-01' - cast(timezone('UTC', event_timestamp) as date) as days_ago
  from ({CLEAN_EVENTS_SQL})),
u as (
  select user_id, count(*) filter (days_ago <= 7) as recent_events,
         count(*) filter (days_ago > 7) / nullif((max(days_ago) - 1) // 7, 0) as usual_events, max(event_timestamp) as last_event
  from e where days_ago between 1 and 28 group by 1)
select user_id, recent_events, usual_events, recent_events / usual_events - 1 as change, last_event
from u where recent_events <= usual_events / 2
"""

CUSTOMER_SEGMENTS_SQL = f"""
with b as (
  select user_id, date '2025-07-01' - max(cast(timezone('UTC', event_timestamp) as date)) as recency_days,
         count(*) as purchases, round(coalesce(sum(price), 0.0), 2) as total_spent
  from ({PRICED_PURCHASES_SQL}) group by 1)
select user_id, recency_days::int as recency_days, purchases, total_spent,
       (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int as recency_score,
       (1 + 5 * (rank() over (order by purchases) - 1) // count(*) over ())::int as frequency_score,
       (1 + 5 * (rank() over (order by total_spent) - 1) // count(*) over ())::int as monetary_score
from b
"""

PURCHASE_FUNNEL_SQL = f"""
with e as materialized (select * from ({CLEAN_EVENTS_SQL}) where product_id is not null),
v as (select user_id, product_id, min(event_timestamp) as t from e where event_type = 'view' group by 1, 2),
c as (select e.user_id, e.product_id, min(e.event_timestamp) as t from e join v using (user_id, product_id)
      where event_type = 'click' and e.event_timestamp >= v.t group by 1, 2),
p as (select distinct e.user_id, e.product_id from e join c using (user_id, product_id)
      where event_type = 'purchase' and e.event_timestamp >= c.t),
d as ({DIM_PRODUCT_SQL})
select upper(trim(d.category, ' ')) as category, count(*) as viewed, count(c.t) as clicked, count(p.user_id) as purchased,
       count(c.t) / count(*) as click_rate, count(p.user_id) / nullif(count(c.t), 0) as purchase_rate
from v left join c using (user_id, product_id) left join p using (user_id, product_id) left join d using (product_id)
group by 1
"""
