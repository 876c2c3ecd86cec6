"""Predictions for stock planning and recommendation, learned from the cleaned click stream.

Both functions take the events that :func:`tessera.operators.cleaning.clean_events` returns and look only at
what happened before ``as_of``, so later events can judge them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.commerce import category_name
from tessera.operators.joins import spread_join
from tessera.operators.ranking import global_row_number

WEEK_SECONDS = 7 * 24 * 3600
_EVIDENCE = ["purchases", "clicks", "views"]


def weekly_activity(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Purchases, clicks and views per product and whole week before ``as_of``; week 0 is the last one."""
    age = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("event_timestamp")
    weeks = F.floor((age - 1) / (WEEK_SECONDS * 1_000_000)).cast("int")
    count = lambda kind: F.count_if(F.col("event_type") == kind)
    return events.where((F.col("event_timestamp") < F.lit(as_of)) & F.col("product_id").isNotNull()).groupBy(
        "product_id", weeks.alias("week")).agg(
        count("purchase").alias("purchases"), count("click").alias("clicks"), count("view").alias("views"))


def _evidence(activity: DataFrame, products: DataFrame, last_week: int, weeks: int) -> DataFrame:
    """Mean weekly activity of every product over the ``weeks`` weeks from ``last_week`` back."""
    seen = activity.where(F.col("week").between(last_week, last_week + weeks - 1)).groupBy("product_id").agg(
        *[(F.sum(c) / weeks).alias(c) for c in _EVIDENCE])
    return products.join(seen, "product_id", "left").fillna(0.0, _EVIDENCE)


def demand_forecast(events: DataFrame, products: DataFrame, as_of: dt.datetime, weeks: int = 2) -> DataFrame:
    """Expected purchases of every product in the seven days from ``as_of`` on.

    A linear regression learns how purchases, clicks and views of the ``weeks`` weeks before the last one
    led to the purchases of the last week, and is then applied to the latest weeks. Clicks and views matter
    because they are far more frequent than purchases, so they tell slow sellers apart. Products that sell
    more also vary more, so they weigh less in the fit.
    """
    products = products.where("product_id is not null").select("product_id").distinct()
    activity = weekly_activity(events, as_of).where(F.col("week") <= weeks).checkpoint()
    vectors = VectorAssembler(inputCols=_EVIDENCE, outputCol="features")
    sold = activity.where("week = 0").select("product_id", F.col("purchases").cast("double").alias("label"))
    past = _evidence(activity, products, 1, weeks).join(sold, "product_id", "left").fillna(0.0, ["label"]).withColumn(
        "weight", 1 / (1 + F.col("purchases") + F.col("clicks") / 4 + F.col("views") / 8))
    latest = vectors.transform(_evidence(activity, products, 0, weeks))
    if past.where("label > 0").isEmpty():  # nothing to learn from: the mean of what was sold
        return latest.select("product_id", F.col("purchases").alias("forecast_units"))
    model = LinearRegression(weightCol="weight", regParam=0.1, fitIntercept=False).fit(vectors.transform(past))
    return model.transform(latest).select("product_id", F.greatest("prediction", F.lit(0.0)).alias("forecast_units"))


EVERYTHING = "*"


def _ranked_lists(products: DataFrame, interest: DataFrame) -> DataFrame:
    """``list, place, product_id, share``: products by general interest, over all and within each category."""
    total = interest.agg(F.sum("n")).scalar()
    listed = products.join(interest, "product_id", "left").select(
        "product_id", F.coalesce(F.col("n") / total, F.lit(0.0)).alias("share"),
        F.explode(F.array(F.lit(EVERYTHING), F.concat(F.lit("="), F.coalesce("category", F.lit(""))))).alias("list"))
    placed = global_row_number(listed, [F.col("list"), F.col("share").desc(), F.col("product_id")], "at")
    first = placed.groupBy("list").agg(F.min("at").alias("first"), F.sum("share").alias("list_share"))
    return spread_join(placed, first, ["list"], ["product_id"], "inner").select(
        "list", (F.col("at") - F.col("first") + 1).alias("place"), "product_id", "share", "list_share")


def _free_places(wanted: DataFrame, owned: DataFrame, count: int) -> DataFrame:
    """The first ``count`` places of every wanted list that the user does not own yet.

    ``owned`` has the places of what a user owns. An owned place with fewer than ``count`` free ones before
    it moves all later free places back by one, so ``count`` counters per user and list say it all.
    """
    order = Window.partitionBy("user_id", "list").orderBy("place")
    gaps = owned.withColumn("gap", F.col("place") - F.row_number().over(order)).where(F.col("gap") < count)
    moved = gaps.groupBy("user_id", "list").agg(*[F.count_if(F.col("gap") <= g).alias(f"moved_{g}") for g in range(count)])
    places = F.array(*[F.lit(g + 1) + F.coalesce(f"moved_{g}", F.lit(0)) for g in range(count)])
    return wanted.join(moved, ["user_id", "list"], "left").withColumn("place", F.explode(places)).drop(
        *[f"moved_{g}" for g in range(count)])


def recommend_products(events: DataFrame, products: DataFrame, as_of: dt.datetime, count: int = 10,
                       trust: float = 200.0) -> DataFrame:
    """The ``count`` products that each customer most likely buys next, none of them bought before.

    The score is the product's share of all customers' interest, raised for products of the customer's
    favourite category by how much more the customer looks at it than others do. ``trust`` is the number of
    own events at which this taste counts as much as everybody's. ``products`` has ``product_id`` and
    ``category``. Customers get fewer products only if there are fewer that they have not bought.
    """
    catalogue = products.select("product_id", category_name("category").alias("category"))
    past = events.where((F.col("event_timestamp") < F.lit(as_of)) & F.col("product_id").isNotNull()).groupBy(
        "user_id", "product_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("event_type") == "purchase").alias("bought")).checkpoint()
    known = spread_join(past, catalogue.withColumn("known", F.lit(True)), ["product_id"], ["user_id"]).withColumn(
        "list", F.concat(F.lit("="), F.coalesce("category", F.lit("")))).checkpoint()
    lists = _ranked_lists(catalogue, known.where("known").groupBy("product_id").agg(F.sum("n").alias("n"))).checkpoint()

    tastes = known.where("known").groupBy("user_id", "list").agg(F.sum("n").alias("own"))
    shares = lists.where(F.col("list") != EVERYTHING).select("list", "list_share").distinct()
    favourites = spread_join(tastes, shares, ["list"], ["user_id"], "inner").groupBy("user_id").agg(
        F.sum("own").alias("all"), F.max(F.struct("own", "list", "list_share")).alias("f")).select(
        "user_id", "f.list", _lift(F.col("f.own"), F.col("all"), F.col("f.list_share"), trust).alias("lift")).where("lift > 1")
    everyone = past.select("user_id").distinct().select("user_id", F.lit(EVERYTHING).alias("list"), F.lit(1.0).alias("lift"))

    bought = known.where("known and bought").select("user_id", "product_id", F.explode(F.array(F.lit(EVERYTHING), "list")).alias("list"))
    owned = spread_join(bought, lists.select("list", "product_id", "place"), ["list", "product_id"], ["user_id"], "inner")
    offers = spread_join(_free_places(everyone.unionByName(favourites), owned, count), lists.drop("list_share"),
                         ["list", "place"], ["user_id"], "inner")
    scored = offers.groupBy("user_id", "product_id").agg(F.max(F.col("share") * F.col("lift")).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "user_id", "rank", "product_id", "score")


def _lift(own: Column, total: Column, share: Column, trust: float) -> Column:
    """How much more a customer looks at a category than others do, near 1 for customers with few events."""
    return (own + trust * share) / ((total + trust) * share)
