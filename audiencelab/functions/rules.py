"""Segment rules as boolean Column builders.

Each builder returns the raw rule, which is NULL when an input is NULL;
``flag`` turns that into the never-NULL flag (NULL counts as false). The
quality check that re-evaluates the rules uses the raw form instead, so a
rule that cannot be evaluated is not reported as a violation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from audiencelab.functions.time import date_lit

ACTIVE = "active"
CHURNED = "churned"

SEGMENT_FLAGS = {
    "high_value_engaged": "is_high_value_engaged",
    "at_risk_dormant": "is_at_risk_dormant",
    "upgrade_candidate": "is_upgrade_candidate",
    "winback_target": "is_winback_target",
    "engagement_declining": "is_engagement_declining",
}

# Display labels of the five segments, in presentation order.
SEGMENT_LABELS = {
    "High-value engaged": "is_high_value_engaged",
    "At-risk dormant": "is_at_risk_dormant",
    "Upgrade candidate": "is_upgrade_candidate",
    "Winback target": "is_winback_target",
    "Engagement declining": "is_engagement_declining",
}

FLAG_COLUMNS = ["is_eligible", *SEGMENT_FLAGS.values()]


@dataclass(frozen=True)
class SegmentRules:
    """Thresholds of the five segments."""

    high_value_activity: str = "logins_last_14_days"
    high_value_min_activity: int = 5
    high_value_min_rate: float = 0.30
    high_value_plan: str = "premium"
    dormant_min_days: int = 30
    dormant_max_days: int = 60
    upgrade_plans: tuple[str, ...] = ("basic", "standard")
    upgrade_min_logins: int = 10
    winback_days: int = 90
    winback_min_rate: float = 0.20
    declining_ratio: float = 0.5


ASOF_RULES = SegmentRules()
LIVE_RULES = SegmentRules(high_value_activity="active_days_last_14_days")


def flag(rule: Column) -> Column:
    """A never-NULL flag from a rule: NULL reads as false."""
    return F.coalesce(rule, F.lit(False))


def is_active() -> Column:
    return F.col("subscription_status") == ACTIVE


def eligible_rule(consent_col: str = "has_consent") -> Column:
    return is_active() & F.col(consent_col)


def plan_is(names: Sequence[str]) -> Column:
    return F.col("subscription_plan").isin(list(names))


def high_value_rule(rules: SegmentRules, gate: Column, on_plan: Callable[[Sequence[str]], Column] = plan_is) -> Column:
    return (
        gate
        & on_plan([rules.high_value_plan])
        & (F.col(rules.high_value_activity) >= rules.high_value_min_activity)
        & (F.col("campaign_open_rate_last_60_days") > rules.high_value_min_rate)
    )


def at_risk_rule(rules: SegmentRules, gate: Column) -> Column:
    return gate & F.col("days_since_last_activity").between(rules.dormant_min_days, rules.dormant_max_days)


def upgrade_rule(rules: SegmentRules, gate: Column, on_plan: Callable[[Sequence[str]], Column] = plan_is) -> Column:
    return (
        gate
        & on_plan(rules.upgrade_plans)
        & (F.col("logins_last_30_days") >= rules.upgrade_min_logins)
        & (F.col("support_tickets_last_90_days") == 0)
    )


def winback_rule(rules: SegmentRules, anchor: dt.datetime | None) -> Column:
    """Churned recently and still opening. With ``anchor`` None the limit is
    taken from each row's ``as_of_timestamp`` (marts of several dates)."""
    if anchor is None:
        since = F.date_sub(F.to_date("as_of_timestamp"), rules.winback_days)
    else:
        since = date_lit(anchor.date() - dt.timedelta(days=rules.winback_days))
    return (
        (F.col("subscription_status") == CHURNED)
        & (F.col("status_change_date") >= since)
        & (F.col("campaign_open_rate_last_60_days") > rules.winback_min_rate)
    )


def declining_rule(rules: SegmentRules, gate: Column) -> Column:
    prior = F.col("active_days_prior_14_days")
    return gate & (prior > 0) & (F.col("active_days_last_14_days") < prior * F.lit(rules.declining_ratio))


def segment_flags(
    rules: SegmentRules,
    anchor: dt.datetime | None,
    gate: Column | None = None,
    on_plan: Callable[[Sequence[str]], Column] = plan_is,
) -> dict[str, Column]:
    """The five segment flags. ``gate`` is what every non-winback flag requires
    (active status in the marts; eligibility in the explorer preview).
    ``on_plan`` tells whether the row's customer has one of the named plans."""
    gate = is_active() if gate is None else gate
    return {
        "is_high_value_engaged": flag(high_value_rule(rules, gate, on_plan)),
        "is_at_risk_dormant": flag(at_risk_rule(rules, gate)),
        "is_upgrade_candidate": flag(upgrade_rule(rules, gate, on_plan)),
        "is_winback_target": flag(winback_rule(rules, anchor)),
        "is_engagement_declining": flag(declining_rule(rules, gate)),
    }
