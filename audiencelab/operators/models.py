"""Learned scores over the per-customer metrics, with Spark ML.

Both models train and score as distributed Spark ML pipelines on the
metrics table (one row per customer): feature assembly and scaling are
column expressions, logistic regression and k-means fit by distributed
gradient / Lloyd iterations, so no step gathers the customers in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def engagement_features(metrics: DataFrame) -> DataFrame:
    """Numeric model inputs from as-of metrics; log-scaled counts and recency.

    Customers without events have a recency of 0 and ``f_no_activity`` set.
    """
    recency = F.greatest(F.coalesce(F.col("days_since_last_activity"), F.lit(0)), F.lit(0)).cast("double")
    return metrics.select(
        "*",
        F.log1p(F.col("logins_last_30_days").cast("double")).alias("f_logins_30"),
        F.log1p(F.col("logins_last_14_days").cast("double")).alias("f_logins_14"),
        F.log1p(recency).alias("f_recency"),
        F.col("days_since_last_activity").isNull().cast("double").alias("f_no_activity"),
        F.log1p(F.col("support_tickets_last_90_days").cast("double")).alias("f_tickets_90"),
        F.col("active_days_last_14_days").cast("double").alias("f_active_14"),
        F.col("active_days_prior_14_days").cast("double").alias("f_prior_14"),
        F.col("campaign_open_rate_last_60_days").cast("double").alias("f_open_rate"),
    )


FEATURES = ["f_logins_30", "f_logins_14", "f_recency", "f_no_activity", "f_tickets_90", "f_active_14", "f_prior_14", "f_open_rate"]


def churn_pipeline(reg_param: float = 0.01) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    )


def fit_churn(labelled: DataFrame) -> PipelineModel:
    """Fit on rows with ``label`` 1 (churned) or 0 (active)."""
    return churn_pipeline().fit(labelled)


def churn_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``churn_probability``, the model's probability of the churned class."""
    scored = model.transform(rows)
    return scored.withColumn("churn_probability", vector_to_array("probability")[1]).drop(
        "raw_features", "features", "rawPrediction", "probability", "prediction"
    )


def cluster_pipeline(k: int = 4, seed: int = 7) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
        ]
    )
