"""Learned jobs: held-out accuracy of the churn model, exact nearest-centre cluster assignment."""

import datetime as dt

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from audiencelab.operators import models
from audiencelab.plans.features import jobs as features


ANCHOR = dt.datetime(2025, 6, 30)


def test_churn_model_separates_held_out_customers(spark):
    # made-up rows for the test: those who churned had logged in less, with much overlap
    rng = np.random.default_rng(5)
    rows = []
    for k in range(600):
        left = k % 4 == 0
        logins = int(rng.poisson(3 if left else 7))
        rows.append((k, logins, logins // 2, int(rng.integers(0, 9)), 0, logins // 3, logins // 3, float(rng.random()), float(left)))
    metrics = spark.createDataFrame(
        rows,
        "id int, logins_last_30_days long, logins_last_14_days long, days_since_last_activity long, support_tickets_last_90_days long, "
        "active_days_last_14_days long, active_days_prior_14_days long, campaign_open_rate_last_60_days double, label double",
    )
    labelled = models.engagement_features(metrics)
    model = models.fit_churn(labelled.where("id % 5 <> 0"))
    scored = model.transform(labelled.where("id % 5 = 0"))
    assert BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored) > 0.8
