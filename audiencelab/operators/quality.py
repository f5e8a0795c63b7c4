"""Data-quality checks as violation queries.

Every check returns the offending values or rows; an empty result is a
pass. Counting checks run as one aggregation per table, and the key checks
aggregate *before* they shuffle or join, so a key held by a huge share of
rows (a monitoring account, a weekly newsletter) costs one partial count
per task rather than one oversized task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.functions import rules as R
from audiencelab.functions.time import date_lit, parse_anchor, ts_lit

# Declared value lists of the staged tables and marts.
ACCEPTED_VALUES = {
    ("stg_product_events", "event_type"): ["login", "stream_start", "feature_use", "support_ticket"],
    ("stg_campaign_interactions", "channel"): ["email", "push", "sms", "paid_social"],
    ("stg_campaign_interactions", "interaction_type"): ["sent", "delivered", "opened", "clicked", "unsubscribed"],
    ("stg_consent_purpose_code", "legal_ground"): [
        "Legal Obligation",
        "Performance of contract",
        "Legitimate interest",
        "Consent",
    ],
}
PLAN_VALUES = ["basic", "standard", "premium"]
STATUS_VALUES = ["active", "churned", "paused"]

# Freshness limits in seconds: warn past one day, error past two.
WARN_AFTER_SECONDS = 24 * 3600
ERROR_AFTER_SECONDS = 48 * 3600


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, failures): NULL rows per column, from one aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns]
    return counts.select(F.inline(F.array(*rows)))


def unexpected_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """(value, n): non-NULL values outside ``values`` (exact, case-sensitive)."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """(value, n): non-NULL child values with no equal parent key.

    The child is first counted per value, so the anti-join shuffles one row
    per distinct value however skewed the child is.
    """
    counted = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = parent.select(F.col(key).alias("value")).where(F.col("value").isNotNull()).distinct()
    return counted.join(keys, "value", "left_anti")


# Lowest and highest valid value of each metric; None where there is no highest.
METRIC_BOUNDS = {
    "logins_last_30_days": (0, None),
    "logins_last_14_days": (0, None),
    "support_tickets_last_90_days": (0, None),
    "active_days_last_14_days": (0, 14),
    "active_days_prior_14_days": (0, 14),
    "campaign_open_rate_last_60_days": (0, 1),
}


def out_of_range(metrics: dict[str, Column]) -> Column:
    """Whether any of the named metrics lies outside its bounds; NULL lies inside."""
    outside = F.lit(False)
    for name in METRIC_BOUNDS.keys() & metrics.keys():
        low, high = METRIC_BOUNDS[name]
        value = F.coalesce(metrics[name], F.lit(low))
        outside = outside | (value < low if high is None else ~value.between(low, high))
    return outside


def metric_range_violations(live: DataFrame, asof: DataFrame) -> DataFrame:
    """(model_name, customer_id) of metrics rows outside their valid ranges."""
    bad = [
        rows.where(out_of_range({c: F.col(c) for c in rows.columns})).select(F.lit(model).alias("model_name"), "customer_id")
        for model, rows in (("int_customer_metrics", live), ("int_customer_metrics_date", asof))
    ]
    return bad[0].unionByName(bad[1])


def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def segment_rule_violations(mart: DataFrame, anchor: dt.datetime, rules: R.SegmentRules = R.LIVE_RULES) -> DataFrame:
    """(customer_id, segment_name) where a flag is set but its rule is false.

    One scan of the mart: each row yields the names of its violated
    segments, which are then exploded. Count metrics read NULL as 0; a rule
    that still evaluates to NULL (unknown recency or change date) is not
    reported.
    """
    active = F.col("subscription_status") == R.ACTIVE
    since = anchor.date() - dt.timedelta(days=rules.winback_days)
    checks = {
        "high_value_engaged": (
            "is_high_value_engaged",
            active
            & (F.col("subscription_plan") == rules.high_value_plan)
            & (_z(rules.high_value_activity) >= rules.high_value_min_activity)
            & (_z("campaign_open_rate_last_60_days") > rules.high_value_min_rate),
        ),
        "at_risk_dormant": (
            "is_at_risk_dormant",
            active & F.col("days_since_last_activity").between(rules.dormant_min_days, rules.dormant_max_days),
        ),
        "upgrade_candidate": (
            "is_upgrade_candidate",
            active
            & F.col("subscription_plan").isin(list(rules.upgrade_plans))
            & (_z("logins_last_30_days") >= rules.upgrade_min_logins)
            & (_z("support_tickets_last_90_days") == 0),
        ),
        "winback_target": (
            "is_winback_target",
            (F.col("subscription_status") == R.CHURNED)
            & (F.col("status_change_date") >= F.lit(since.isoformat()).cast("date"))
            & (_z("campaign_open_rate_last_60_days") > rules.winback_min_rate),
        ),
        "engagement_declining": (
            "is_engagement_declining",
            active
            & (_z("active_days_prior_14_days") > 0)
            & (_z("active_days_last_14_days") < F.col("active_days_prior_14_days") * F.lit(rules.declining_ratio)),
        ),
    }
    names = F.array_compact(
        F.array(*[F.when((F.col(flag_col) == F.lit(True)) & ~rule, F.lit(name)) for name, (flag_col, rule) in checks.items()])
    )
    return mart.select("customer_id", F.explode(names).alias("segment_name"))


def exclusive_violations(mart: DataFrame) -> DataFrame:
    """Churned customers flagged high-value engaged."""
    return mart.where(
        (F.col("subscription_status") == R.CHURNED) & (F.col("is_high_value_engaged") == F.lit(True))
    ).select("customer_id", "subscription_status", "is_high_value_engaged")


def _floor_seconds(micros: Column) -> Column:
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def freshness(sources: dict[str, tuple[DataFrame, str]], now: dt.datetime) -> DataFrame:
    """(source, max_loaded_at, age_seconds, status) per source.

    ``sources`` maps a source name to its frame and timestamp column. The
    newest value comes from a plain ``max`` (partial per task); the age is
    floored to whole seconds, negative for rows dated in the future.
    """
    parts = []
    for name, (frame, column) in sources.items():
        newest = frame.agg(F.max(column).alias("max_loaded_at"))
        micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), ts_lit(now))
        parts.append(
            newest.select(F.lit(name).alias("source"), "max_loaded_at", _floor_seconds(micros).alias("age_seconds"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.col("age_seconds")
    status = (
        F.when(age.isNull(), "error")
        .when(age <= WARN_AFTER_SECONDS, "pass")
        .when(age <= ERROR_AFTER_SECONDS, "warn")
        .otherwise("error")
    )
    return out.withColumn("status", status)


def source_health(
    sources: dict[str, tuple[DataFrame, str]],
    first: dt.date,
    last: dt.date,
    limits: dict[str, tuple[float, float]],
    shares: dict[str, float],
) -> DataFrame:
    """One row per source and date: volume against the usual one, and the age of the newest row at the day's end.

    ``sources`` maps names to (rows, timestamp column), ``limits`` to the hours
    after which to warn and to fail, and ``shares`` to the lowest normal share of
    the usual volume: the median of the same weekday in the four weeks before.
    Each source is reduced to one row a day before anything else.
    """
    grid = F.explode(F.sequence(date_lit(first), date_lit(last))).alias("source_date")
    parts = []
    for name, (rows, column) in sources.items():
        ts = F.col(column)
        daily = rows.where(ts < ts_lit(parse_anchor(last) + dt.timedelta(days=1))).groupBy(F.to_date(ts).alias("source_date"))
        daily = daily.agg(F.count("*").alias("row_count"), F.max(ts).alias("newest"))
        dates = rows.sparkSession.range(1).select(grid, F.lit(0).cast("long").alias("row_count"), F.lit(None).cast("timestamp_ntz").alias("newest"))
        warn, error = limits[name]
        settings = [F.lit(name).alias("source"), F.lit(warn * 3600).alias("warn"), F.lit(error * 3600).alias("error"), F.lit(shares[name]).alias("share")]
        parts.append(daily.unionByName(dates).select(*settings, "*"))
    days = reduce(DataFrame.unionByName, parts).groupBy("source", "warn", "error", "share", "source_date")
    days = days.agg(F.sum("row_count").alias("row_count"), F.max("newest").alias("newest"))

    history = Window.partitionBy("source").orderBy(F.unix_date("source_date"))  # one row for each day
    weeks_ago = [F.coalesce(F.sum("row_count").over(history.rangeBetween(-7 * k, -7 * k)), F.lit(0)) for k in (1, 2, 3, 4)]
    days = days.withColumns({"weeks": F.sort_array(F.array(*weeks_ago)), "newest": F.max("newest").over(history)})
    day_end = F.date_add("source_date", 1).cast("timestamp_ntz")
    age = F.timestamp_diff("SECOND", F.col("newest"), day_end)
    usual = (F.col("weeks")[1] + F.col("weeks")[2]) / 2
    return days.where(F.col("source_date") >= date_lit(first)).select(
        "source",
        "source_date",
        "row_count",
        usual.alias("usual_rows"),
        age.alias("age_seconds"),
        F.when(age <= F.col("warn"), "pass").when(age <= F.col("error"), "warn").otherwise("error").alias("status"),
        (F.col("row_count") < F.col("share") * usual).alias("low_volume"),
    )
