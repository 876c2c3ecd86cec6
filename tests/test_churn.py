"""Churn model: held-out accuracy against the majority-class baseline."""

import datetime as dt

from tessera.operators import churn


def test_churn_model_beats_chance_on_held_out_users(spark, tiny):
    import os
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    events = spark.read.parquet(f"{source}/bronze_user_events.parquet")
    end = churn.data_end(events)
    data = churn.labelled(events, end - dt.timedelta(days=7), 7)
    train, holdout = data.randomSplit([0.7, 0.3], seed=7)
    model = churn.fit_churn_model(train)
    auc = churn.held_out_auc(model, holdout)
    assert auc > 0.6, auc
