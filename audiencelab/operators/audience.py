"""Audience selection and summaries over segment mart rows.

These are the explorer's questions as distributed queries: pick an
audience by plan, status, open rate and segment, list the filter choices,
and summarise an audience or a whole mart. Summaries are single
aggregations (partial per task, then merged), never a collect of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelab.functions.rules import SEGMENT_FLAGS, SEGMENT_LABELS

DISPLAY_COLUMNS = [
    "customer_id",
    "email",
    "subscription_plan",
    "subscription_status",
    "campaign_open_rate_last_60_days",
    "logins_last_30_days",
    "active_days_last_14_days",
    "is_high_value_engaged",
    "is_at_risk_dormant",
    "is_upgrade_candidate",
    "is_winback_target",
    "is_engagement_declining",
]


def _member_of(column: str, values: Sequence[str] | None) -> Column:
    """``values`` None means every non-NULL value present; an empty list matches nothing."""
    if values is None:
        return F.col(column).isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return F.col(column).isin(list(values))


def audience(
    segments: DataFrame,
    plans: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    min_open_rate: float = 0.0,
    segment: str | None = None,
) -> DataFrame:
    """Eligible rows matching every filter; matching is exact and case-sensitive."""
    cond = (
        F.col("is_eligible")
        & _member_of("subscription_plan", plans)
        & _member_of("subscription_status", statuses)
        & (F.col("campaign_open_rate_last_60_days") >= F.lit(float(min_open_rate)))
    )
    if segment is not None:
        if segment not in SEGMENT_FLAGS.values():
            raise ValueError(f"unknown segment flag: {segment}")
        cond = cond & F.col(segment)
    return segments.where(cond)


def facets(segments: DataFrame) -> DataFrame:
    """Distinct non-NULL plans and statuses of eligible rows, as (facet, value)."""
    eligible = segments.where(F.col("is_eligible"))
    stacked = eligible.select(
        F.inline(
            F.array(
                F.struct(F.lit("subscription_plan").alias("facet"), F.col("subscription_plan").alias("value")),
                F.struct(F.lit("subscription_status").alias("facet"), F.col("subscription_status").alias("value")),
            )
        )
    )
    return stacked.where(F.col("value").isNotNull()).distinct().orderBy("facet", "value")


def kpis(rows: DataFrame) -> DataFrame:
    """Size, mean open rate, premium share and mean recent active days; zeros when empty."""
    premium = F.coalesce(F.col("subscription_plan") == "premium", F.lit(False)).cast("double")
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("audience_size"),
        F.coalesce(F.avg("campaign_open_rate_last_60_days"), F.lit(0.0)).alias("avg_open_rate"),
        F.coalesce(F.avg(premium), F.lit(0.0)).alias("premium_share"),
        F.coalesce(F.avg(F.col("active_days_last_14_days").cast("double")), F.lit(0.0)).alias("avg_active_days_14d"),
    )


def _segment_counts() -> list[Column]:
    return [F.count_if(F.col(flag)).cast("long").alias(name) for name, flag in SEGMENT_FLAGS.items()]


def kpis_by_plan(segments: DataFrame) -> DataFrame:
    """Headline numbers and segment counts per plan among eligible rows."""
    return (
        segments.where(F.col("is_eligible"))
        .groupBy("subscription_plan")
        .agg(
            F.count(F.lit(1)).cast("long").alias("audience_size"),
            F.avg("campaign_open_rate_last_60_days").alias("avg_open_rate"),
            F.avg(F.col("active_days_last_14_days").cast("double")).alias("avg_active_days_14d"),
            *_segment_counts(),
        )
    )


def reach(segments: DataFrame) -> DataFrame:
    """Eligible customers per segment label; five rows, zeros kept."""
    eligible = segments.where(F.col("is_eligible"))
    counts = eligible.agg(
        *[F.count_if(F.coalesce(F.col(flag), F.lit(False))).cast("long").alias(flag) for flag in SEGMENT_LABELS.values()]
    )
    rows = [F.struct(F.lit(label).alias("segment"), F.col(flag).alias("customers")) for label, flag in SEGMENT_LABELS.items()]
    return counts.select(F.inline(F.array(*rows)))


def records(rows: DataFrame, columns: Sequence[str] = DISPLAY_COLUMNS) -> DataFrame:
    """The display columns present in ``rows``; absent ones are skipped."""
    present = set(rows.columns)
    return rows.select(*[c for c in columns if c in present])


def overlap(segments: DataFrame) -> DataFrame:
    """Distinct customers with a row in both segments, for all 15 pairs.

    Each row yields one boolean per pair; a single aggregation by customer
    (combined inside each task before the shuffle) marks the customers
    having such a row, and a global sum counts them.
    """
    names = sorted(SEGMENT_FLAGS)
    pairs = list(combinations_with_replacement(names, 2))
    per_customer = (
        segments.where(F.col("is_eligible"))
        .groupBy("customer_id")
        .agg(
            *[
                F.bool_or(F.col(SEGMENT_FLAGS[a]) & F.col(SEGMENT_FLAGS[b])).alias(f"p{i}")
                for i, (a, b) in enumerate(pairs)
            ]
        )
    )
    totals = per_customer.agg(*[F.count_if(F.col(f"p{i}")).cast("long").alias(f"p{i}") for i in range(len(pairs))])
    rows = [
        F.struct(F.lit(a).alias("segment_a"), F.lit(b).alias("segment_b"), F.col(f"p{i}").alias("customers"))
        for i, (a, b) in enumerate(pairs)
    ]
    return totals.select(F.inline(F.array(*rows)))


def cohorts(segments: DataFrame) -> DataFrame:
    """Rows and segment counts per signup month and plan."""
    return (
        segments.groupBy(F.trunc("signup_date", "month").alias("signup_month"), "subscription_plan")
        .agg(F.count(F.lit(1)).cast("long").alias("eligible"), *_segment_counts())
    )


def transitions(tagged: DataFrame) -> DataFrame:
    """Entered, left and stayed per segment between two dates.

    ``tagged`` holds mart rows of both dates with a boolean ``later`` column.
    Membership is folded per customer in one aggregation, then counted.
    """
    aggs = []
    for name, flag_col in SEGMENT_FLAGS.items():
        aggs.append(F.bool_or(F.col(flag_col) & ~F.col("later")).alias(f"{name}__1"))
        aggs.append(F.bool_or(F.col(flag_col) & F.col("later")).alias(f"{name}__2"))
    member = tagged.groupBy("customer_id").agg(*aggs)
    totals = []
    for name in SEGMENT_FLAGS:
        before, after = F.coalesce(F.col(f"{name}__1"), F.lit(False)), F.coalesce(F.col(f"{name}__2"), F.lit(False))
        totals += [
            F.count_if(after & ~before).cast("long").alias(f"{name}__entered"),
            F.count_if(before & ~after).cast("long").alias(f"{name}__left"),
            F.count_if(before & after).cast("long").alias(f"{name}__stayed"),
        ]
    counts = member.agg(*totals)
    rows = [
        F.struct(
            F.lit(name).alias("segment"),
            F.col(f"{name}__entered").alias("entered"),
            F.col(f"{name}__left").alias("left"),
            F.col(f"{name}__stayed").alias("stayed"),
        )
        for name in SEGMENT_FLAGS
    ]
    return counts.select(F.inline(F.array(*rows)))


CONVERSION_STAGES = ("delivered", "opened", "clicked")
ALL_ELIGIBLE = "all_eligible"


def conversion_by_segment(segments: DataFrame, stg_interactions: DataFrame) -> DataFrame:
    """Distinct customers delivered, opening and clicking per campaign and segment.

    Interactions are first reduced to one row per (customer, campaign) with
    a flag per stage, and mart rows to distinct (customer, segment) pairs,
    ``all_eligible`` included as a baseline; both reductions aggregate
    before their shuffle, so the join meets one row per pair.
    """
    itype = F.col("interaction_type")
    per_pair = (
        stg_interactions.where(
            F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull() & itype.isin(*CONVERSION_STAGES)
        )
        .groupBy("customer_id", "campaign_id")
        .agg(*[F.bool_or(itype == stage).alias(stage) for stage in CONVERSION_STAGES])
    )
    labels = [F.lit(ALL_ELIGIBLE)] + [F.when(F.col(flag), F.lit(name)) for name, flag in SEGMENT_FLAGS.items()]
    members = (
        segments.where(F.col("is_eligible"))
        .select("customer_id", F.explode(F.array_compact(F.array(*labels))).alias("segment"))
        .distinct()
    )
    counts = (
        per_pair.join(members, "customer_id")
        .groupBy("campaign_id", "segment")
        .agg(*[F.count_if(F.col(stage)).cast("long").alias(f"{stage}_customers") for stage in CONVERSION_STAGES])
    )
    delivered = F.col("delivered_customers")
    return counts.select(
        "campaign_id",
        "segment",
        "delivered_customers",
        "opened_customers",
        "clicked_customers",
        F.when(delivered > 0, F.col("opened_customers") / delivered).otherwise(F.lit(0.0)).alias("open_rate"),
        F.when(delivered > 0, F.col("clicked_customers") / delivered).otherwise(F.lit(0.0)).alias("click_rate"),
    )
