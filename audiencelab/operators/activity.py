"""Activity, funnel, consent-coverage and approximate reports.

Grouped counts with distinct counts are planned by Spark as a two-level
aggregation (first by group and distinct value, then by group), so a hot
group such as a weekly newsletter is split across tasks by its customers.
The approximate reports use HyperLogLog++ and Greenwald-Khanna sketches,
which merge per task and never gather raw values in one place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.functions.time import days_before, in_window
from audiencelab.operators.metrics import DELIVERED, OPENED, open_rate

# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def daily_activity(stg_events: DataFrame) -> DataFrame:
    """Events and distinct active customers per event date and type."""
    return (
        stg_events.where(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("event_date"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers"))
    )


def campaign_funnel(stg_interactions: DataFrame) -> DataFrame:
    """Rows, distinct interactions and distinct customers per campaign, channel and stage."""
    return stg_interactions.groupBy("campaign_id", "channel", "interaction_type").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("interaction_id").alias("distinct_interactions"),
        F.count_distinct("customer_id").alias("customers"),
    )


def channel_engagement(stg_interactions: DataFrame, anchor: dt.datetime, days: int = 60) -> DataFrame:
    """Delivered, opened and open rate per channel in the trailing window."""
    itype = F.col("interaction_type")
    rows = stg_interactions.where(in_window(F.col("interaction_ts"), days_before(anchor, days), anchor))
    counts = rows.groupBy("channel").agg(
        F.count_if(itype == DELIVERED).cast("long").alias("delivered"),
        F.count_if(itype == OPENED).cast("long").alias("opened"),
    )
    return counts.withColumn("open_rate", open_rate(F.col("opened"), F.col("delivered")))


def consent_coverage(stg_consent: DataFrame, stg_purposes: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Distinct consenting ids per lookup purpose, and how many are known customers.

    Grants are reduced to distinct (purpose, id) pairs first; the known-id
    marker then joins one row per id.
    """
    pairs = (
        stg_consent.where(F.col("customer_id").isNotNull() & F.col("purpose_code").isNotNull())
        .select("purpose_code", "customer_id")
        .distinct()
    )
    known = stg_customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    marked = pairs.join(known.withColumn("_known", F.lit(True)), "customer_id", "left")
    per_code = marked.groupBy("purpose_code").agg(
        F.count(F.lit(1)).alias("consenting"), F.count_if(F.col("_known").isNotNull()).cast("long").alias("known")
    )
    return stg_purposes.join(per_code, "purpose_code", "left").select(
        "purpose_code",
        "name",
        "legal_ground",
        F.coalesce("consenting", F.lit(0).cast("long")).alias("consenting"),
        F.coalesce("known", F.lit(0).cast("long")).alias("known"),
    )


def approx_daily_active(events: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct active customers per event date (HyperLogLog++)."""
    return (
        events.where(F.col("event_ts").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.to_date("event_ts").alias("event_date"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"))
    )


def approx_campaign_reach(stg_interactions: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct customers each campaign delivered to."""
    return (
        stg_interactions.where(
            (F.col("interaction_type") == DELIVERED)
            & F.col("campaign_id").isNotNull()
            & F.col("customer_id").isNotNull()
        )
        .groupBy("campaign_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("reach"))
    )


QUANTILE_METRICS = ["campaign_open_rate_last_60_days", "logins_last_30_days", "active_days_last_14_days"]
QUANTILES = [0.25, 0.5, 0.9, 0.99]


def approx_quantiles(
    rows: DataFrame,
    metrics: Sequence[str] = QUANTILE_METRICS,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """(metric, q, value): approximate quantiles; each value occurs in the input."""
    sketch = rows.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), list(quantiles), accuracy).alias(m)
            for m in metrics
        ]
    )
    structs = [
        F.struct(F.lit(m).alias("metric"), F.lit(float(qv)).alias("q"), F.col(m)[i].alias("value"))
        for m in metrics
        for i, qv in enumerate(quantiles)
    ]
    return sketch.select(F.inline(F.array(*structs)))


MODE_METRICS = [
    "logins_last_30_days",
    "days_since_last_activity",
    "support_tickets_last_90_days",
    "active_days_last_14_days",
    "active_days_prior_14_days",
    "campaign_open_rate_last_60_days",
]


def mode_differences(wide: DataFrame, metrics: Sequence[str] = MODE_METRICS) -> DataFrame:
    """(customer_id, metric, asof_value, live_value, preview_value) where the three differ.

    ``wide`` holds ``<metric>__asof``, ``__live`` and ``__preview`` columns
    per customer; NULL equals NULL and differs from any number.
    """
    structs = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"{m}__asof").cast("double").alias("asof_value"),
            F.col(f"{m}__live").cast("double").alias("live_value"),
            F.col(f"{m}__preview").cast("double").alias("preview_value"),
        )
        for m in metrics
    ]
    long = wide.select("customer_id", F.inline(F.array(*structs)))
    same = F.col("asof_value").eqNullSafe(F.col("live_value")) & F.col("live_value").eqNullSafe(F.col("preview_value"))
    return long.where(~same)
