"""Customer profiles, eligibility and the segment marts.

A mart row is a staged customer row joined to its metrics and to the
consent marker, with six boolean flags. The as-of and live marts keep only
eligible rows (active status and consent); the explorer preview keeps every
row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.functions.rules import (
    ASOF_RULES,
    LIVE_RULES,
    SegmentRules,
    eligible_rule,
    flag,
    segment_flags,
)
from audiencelab.operators.metrics import ASOF, LIVE, PREVIEW, MetricMode, metric_output_columns

PROFILE_COLUMNS = [
    "customer_id",
    "email",
    "phone_number",
    "signup_date",
    "subscription_plan",
    "subscription_status",
    "status_change_date",
]

MART_PROFILE_COLUMNS = [
    "customer_id",
    "email",
    "subscription_plan",
    "subscription_status",
    "signup_date",
    "status_change_date",
]

FLAG_ORDER = [
    "is_eligible",
    "is_high_value_engaged",
    "is_at_risk_dormant",
    "is_upgrade_candidate",
    "is_winback_target",
    "is_engagement_declining",
]


def customer_profile(stg_customers: DataFrame, metrics: DataFrame, consenting: DataFrame) -> DataFrame:
    """Distinct staged customer rows with their metrics and ``has_consent``.

    Metrics and the consent set hold one row per id, so the left joins never
    fan out; exact repeated customer rows collapse, while an id with two
    differing rows keeps both.
    """
    marker = consenting.select("customer_id", F.lit(True).alias("_consent"))
    joined = (
        stg_customers.select(*PROFILE_COLUMNS)
        .distinct()
        .join(metrics, "customer_id", "left")
        .join(marker, "customer_id", "left")
    )
    metric_cols = [c for c in metrics.columns if c != "customer_id"]
    return joined.select(
        *PROFILE_COLUMNS,
        *metric_cols,
        F.coalesce(F.col("_consent"), F.lit(False)).alias("has_consent"),
    )


def distinct_profile_rows(stg_customers: DataFrame) -> DataFrame:
    """Distinct staged customer rows, hash-partitioned by ``customer_id``.

    Partitioning by the id satisfies the distinct (the id is one of its
    keys) and every later join on the id, so the customers are shuffled once.
    """
    return stg_customers.select(*PROFILE_COLUMNS).repartition("customer_id").distinct()


def attach_consent(rows: DataFrame, consenting: DataFrame) -> DataFrame:
    """Add ``has_consent``: whether the row's id is in the (distinct) consent set."""
    marker = consenting.select("customer_id", F.lit(True).alias("_consent"))
    joined = rows.join(marker, "customer_id", "left")
    return joined.select(*rows.columns, F.coalesce(F.col("_consent"), F.lit(False)).alias("has_consent"))


def mart_columns(mode: MetricMode) -> list[str]:
    metric_cols = metric_output_columns(mode)[1:]
    if mode is PREVIEW:
        anchor = [c for c in metric_cols if c == "as_of_timestamp"]
        rest = [c for c in metric_cols if c != "as_of_timestamp"]
        return PROFILE_COLUMNS + rest + FLAG_ORDER + anchor
    return MART_PROFILE_COLUMNS + metric_cols + FLAG_ORDER


def flag_profile(
    profile: DataFrame,
    anchor: dt.datetime | None,
    rules: SegmentRules = ASOF_RULES,
    gate_on_eligibility: bool = False,
) -> DataFrame:
    """Add ``is_eligible`` and the five segment flags to profile rows.

    In the marts every flag but winback requires active status; with
    ``gate_on_eligibility`` (the explorer preview) it requires eligibility.
    """
    eligible = flag(eligible_rule())
    flagged = profile.withColumn("is_eligible", eligible)
    gate = F.col("is_eligible") if gate_on_eligibility else None
    return flagged.withColumns(segment_flags(rules, anchor, gate))


def segment_mart(
    profile: DataFrame,
    anchor: dt.datetime | None,
    mode: MetricMode = ASOF,
    rules: SegmentRules | None = None,
    keep: str = "eligible",
) -> DataFrame:
    """Flag profile rows and select the mart's rows and columns.

    ``anchor`` None takes each row's anchor from ``as_of_timestamp`` (a mart
    of several dates). ``keep`` is ``"eligible"`` (the marts), ``"all"`` (the preview) or
    ``"eligible_or_winback"``, which also keeps consenting churned customers
    who are winback targets, so that segment can be reached at all.
    """
    if rules is None:
        rules = LIVE_RULES if mode is LIVE else ASOF_RULES
    flagged = flag_profile(profile, anchor, rules, gate_on_eligibility=mode is PREVIEW)
    if keep == "eligible":
        flagged = flagged.where(F.col("is_eligible"))
    elif keep == "eligible_or_winback":
        flagged = flagged.where(F.col("is_eligible") | (F.col("is_winback_target") & F.col("has_consent")))
    elif keep != "all":
        raise ValueError(f"unknown keep option: {keep}")
    return flagged.select(*mart_columns(mode))
