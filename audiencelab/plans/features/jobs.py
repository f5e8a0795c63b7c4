"""Feature jobs: staging, consent, metrics, flags and segment marts.

Every job takes a ``SparkSession`` and the folder holding the raw sources
(``<dir>/<table>.parquet``), plus its own parameters with defaults, and
returns a lazy ``DataFrame``. As-of jobs anchor at midnight of
``as_of_date``; live jobs anchor at a clock reading taken once per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.time import DEFAULT_AS_OF_DATE
from audiencelab.operators import metrics as m
from audiencelab.operators.segments import flag_profile
from audiencelab.functions.rules import LIVE_RULES
from audiencelab.plans.context import AudienceBuild, as_of_anchor, capture_now

AsOf = str | dt.date | dt.datetime


# --- staging -----------------------------------------------------------------


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profiles with lower-cased plan and status; every row kept."""
    return AudienceBuild.from_dir(spark, source_dir).customers


def stg_product_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product events with lower-cased type; JSON properties passed through."""
    return AudienceBuild.from_dir(spark, source_dir).events


def stg_campaign_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign interactions with lower-cased channel and funnel stage."""
    return AudienceBuild.from_dir(spark, source_dir).interactions


def stg_consent_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consent grants with the number trimmed and prefixed (no padding)."""
    return AudienceBuild.from_dir(spark, source_dir).consent


def stg_consent_padded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consent grants with the number trimmed, zero-padded to six and prefixed."""
    return AudienceBuild.from_dir(spark, source_dir).consent_padded


def stg_consent_purposes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The purpose lookup: code, name and legal ground."""
    return AudienceBuild.from_dir(spark, source_dir).purposes


# --- consent -------------------------------------------------------------------


def consent_any_purpose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers consenting to any purpose known to the lookup (the marts' rule)."""
    return AudienceBuild.from_dir(spark, source_dir).consenting("any")


def consent_marketing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with a marketing consent (PP_011-PP_014), ids zero-padded."""
    return AudienceBuild.from_dir(spark, source_dir).consenting("marketing")


# --- single metrics ------------------------------------------------------------


def _event_metric(spark: SparkSession, source_dir: str, column: str, as_of_date: AsOf) -> DataFrame:
    build = AudienceBuild.from_dir(spark, source_dir)
    return m.event_metrics(build.events, as_of_anchor(as_of_date), m.ASOF).select("customer_id", column)


def metric_logins_30d(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Logins in the 30 days up to the anchor, per customer id seen in events."""
    return _event_metric(spark, source_dir, "logins_last_30_days", as_of_date)


def metric_logins_14d(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Logins in the 14 days up to the anchor."""
    return _event_metric(spark, source_dir, "logins_last_14_days", as_of_date)


def metric_support_tickets_90d(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Support tickets in the 90 days up to the anchor."""
    return _event_metric(spark, source_dir, "support_tickets_last_90_days", as_of_date)


def metric_recency(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Calendar days from the latest event (any time, even after the anchor) to the anchor date."""
    return _event_metric(spark, source_dir, "days_since_last_activity", as_of_date)


def metric_active_days_14d(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Distinct event dates in the 14 days up to the anchor (both ends inclusive)."""
    return _event_metric(spark, source_dir, "active_days_last_14_days", as_of_date)


def metric_active_days_prior_14d(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Distinct event dates in the 14 days before the recent window (half-open)."""
    return _event_metric(spark, source_dir, "active_days_prior_14_days", as_of_date)


def metric_campaign_counts_60d(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Delivered and opened interactions in the 60 days up to the anchor."""
    build = AudienceBuild.from_dir(spark, source_dir)
    return m.campaign_counts(build.interactions, as_of_anchor(as_of_date), m.ASOF, every_customer=True)


def metric_open_rate_60d(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Open rate (and percentage) over the 60 days up to the anchor."""
    return m.open_rates(metric_campaign_counts_60d(spark, source_dir, as_of_date))


# --- metrics tables ------------------------------------------------------------


def customer_metrics_asof(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Nine rolling engagement metrics per customer at midnight of ``as_of_date``."""
    return AudienceBuild.from_dir(spark, source_dir).metrics(as_of_anchor(as_of_date), m.ASOF)


def customer_metrics_asof_bounded(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """As-of metrics whose recency ignores events after the anchor."""
    return AudienceBuild.from_dir(spark, source_dir).metrics(as_of_anchor(as_of_date), m.ASOF_BOUNDED)


def customer_metrics_live(spark: SparkSession, source_dir: str, now: AsOf | None = None) -> DataFrame:
    """Metrics against the run's clock, with windows open towards the future."""
    return AudienceBuild.from_dir(spark, source_dir).metrics(capture_now(spark, now), m.LIVE)


def customer_metrics_preview(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Metrics as the audience explorer previews them, inside a 90-day event window."""
    return AudienceBuild.from_dir(spark, source_dir).metrics(as_of_anchor(as_of_date), m.PREVIEW)


def customer_profile_join(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Every distinct staged customer row with as-of metrics and a consent marker."""
    return AudienceBuild.from_dir(spark, source_dir).profile(as_of_anchor(as_of_date), m.ASOF)


# --- flags ---------------------------------------------------------------------


def _flag(spark: SparkSession, source_dir: str, column: str, as_of_date: AsOf) -> DataFrame:
    anchor = as_of_anchor(as_of_date)
    profile = AudienceBuild.from_dir(spark, source_dir).profile(anchor, m.ASOF)
    return flag_profile(profile, anchor).select("customer_id", column)


def flag_eligible(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Active status and consent to any known purpose, per staged customer row."""
    build = AudienceBuild.from_dir(spark, source_dir)
    marker = build.consenting("any").select("customer_id", F.lit(True).alias("_c"))
    rows = build.customers.distinct().join(marker, "customer_id", "left")
    eligible = F.coalesce((F.col("subscription_status") == "active") & F.col("_c"), F.lit(False))
    return rows.select("customer_id", eligible.alias("is_eligible"))


def flag_high_value_engaged(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Active premium customers with 5+ logins in 14 days and an open rate above 30%."""
    return _flag(spark, source_dir, "is_high_value_engaged", as_of_date)


def flag_high_value_engaged_live(spark: SparkSession, source_dir: str, now: AsOf | None = None) -> DataFrame:
    """Live variant: 5+ active days in the last 14 days instead of logins."""
    anchor = capture_now(spark, now)
    profile = AudienceBuild.from_dir(spark, source_dir).profile(anchor, m.LIVE)
    return flag_profile(profile, anchor, LIVE_RULES).select("customer_id", "is_high_value_engaged")


def flag_at_risk_dormant(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Active customers whose last event was 30 to 60 calendar days before the anchor."""
    return _flag(spark, source_dir, "is_at_risk_dormant", as_of_date)


def flag_upgrade_candidate(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Active basic/standard customers with 10+ logins in 30 days and no tickets in 90."""
    return _flag(spark, source_dir, "is_upgrade_candidate", as_of_date)


def flag_winback_target(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Customers churned within 90 days of the anchor who open over 20% of campaigns."""
    return _flag(spark, source_dir, "is_winback_target", as_of_date)


def flag_engagement_declining(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Active customers whose recent active days fell below half the prior period's."""
    return _flag(spark, source_dir, "is_engagement_declining", as_of_date)


# --- marts ---------------------------------------------------------------------


def segments_asof(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """The as-of segment mart: eligible customers with profile, metrics and six flags."""
    return AudienceBuild.from_dir(spark, source_dir).segments(as_of_anchor(as_of_date), m.ASOF)


def segments_live(spark: SparkSession, source_dir: str, now: AsOf | None = None) -> DataFrame:
    """The live segment mart against the run's clock."""
    return AudienceBuild.from_dir(spark, source_dir).segments(capture_now(spark, now), m.LIVE)


def segments_preview(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """The explorer's preview: every customer, preview metrics, marketing-only consent."""
    return AudienceBuild.from_dir(spark, source_dir).segments(as_of_anchor(as_of_date), m.PREVIEW)


def segments_marketing_consent(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """As-of mart whose eligibility needs a marketing consent, not any purpose."""
    build = AudienceBuild.from_dir(spark, source_dir)
    return build.segments(as_of_anchor(as_of_date), m.ASOF, consent_rule="marketing_unpadded")


def segments_with_winback(spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE) -> DataFrame:
    """As-of mart that also keeps consenting churned customers who are winback targets."""
    build = AudienceBuild.from_dir(spark, source_dir)
    return build.segments(as_of_anchor(as_of_date), m.ASOF, keep="eligible_or_winback")
