"""Churn probability per customer from click-stream activity.

Features are per-user aggregates of the events before a cut-off date; the label
says whether the user was inactive during the ``horizon_days`` after it. A
logistic regression (Spark ML, trained with distributed gradient aggregation)
is fitted on a past cut-off, where the outcome is known, and then scores every
customer's current features: the probability of no activity in the next
``horizon_days``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import utc_date

FEATURES = ["recency_days", "tenure_days", "total_events", "active_days", "purchases", "views",
            "distinct_products", "events_per_active_day"]


def churn_features(events: DataFrame, cut: dt.date) -> DataFrame:
    """Per-user activity features from events dated before ``cut``."""
    day = utc_date("event_timestamp")
    e = events.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()).withColumn("_d", day)
    e = e.filter(F.col("_d") < F.lit(cut))
    per_user = e.groupBy("user_id").agg(
        F.max("_d").alias("_last"), F.min("_d").alias("_first"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("_d").alias("active_days"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_distinct("product_id").alias("distinct_products"),
    )
    return per_user.select(
        "user_id",
        F.datediff(F.lit(cut), "_last").cast("double").alias("recency_days"),
        F.datediff(F.lit(cut), "_first").cast("double").alias("tenure_days"),
        *[F.col(c).cast("double").alias(c) for c in ("total_events", "active_days", "purchases", "views",
                                                     "distinct_products")],
        (F.col("total_events") / F.col("active_days")).cast("double").alias("events_per_active_day"),
    )


def churn_labels(events: DataFrame, cut: dt.date, horizon_days: int) -> DataFrame:
    """``user_id, label``: 1.0 when the user has no event in [cut, cut + horizon)."""
    day = utc_date("event_timestamp")
    active = events.filter(F.col("user_id").isNotNull() & (day >= F.lit(cut))
                           & (day < F.lit(cut + dt.timedelta(days=horizon_days)))).select("user_id").distinct()
    return active.withColumn("_active", F.lit(True))


def labelled(events: DataFrame, cut: dt.date, horizon_days: int) -> DataFrame:
    feats = churn_features(events, cut)
    return feats.join(churn_labels(events, cut, horizon_days), "user_id", "left").withColumn(
        "label", F.when(F.col("_active"), F.lit(0.0)).otherwise(F.lit(1.0))).drop("_active")


def churn_pipeline(reg_param: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
    ])


def fit_churn_model(training: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    # The scaler and the regression both read the rows; without this the features are computed twice.
    training = training.persist()
    try:
        return churn_pipeline(reg_param).fit(training)
    finally:
        training.unpersist()


def held_out_auc(model: PipelineModel, holdout: DataFrame) -> float:
    """Area under the ROC curve of ``model`` on labelled rows it was not trained on."""
    scored = model.transform(holdout)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


def score_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``customer_id, churn_probability, churn_predicted`` plus the main features."""
    scored = model.transform(features)
    prob = F.get(vector_to_array("probability"), 1)
    return scored.select(
        F.col("user_id").alias("customer_id"),
        prob.alias("churn_probability"),
        (prob >= 0.5).alias("churn_predicted"),
        "recency_days", "total_events", "active_days", "purchases",
    )


def data_end(events: DataFrame) -> dt.date:
    """Day after the latest UTC event date (the scoring cut-off)."""
    last = events.agg(F.max(utc_date("event_timestamp"))).first()[0]
    return last + dt.timedelta(days=1)
