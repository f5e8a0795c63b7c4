"""Audience summaries worked out by hand on a small mart, and filter variants against a brute-force filter."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from audiencelab.operators import audience as ops
from oracle import rows_of_spark

FLAGS = ["is_high_value_engaged", "is_at_risk_dormant", "is_upgrade_candidate", "is_winback_target", "is_engagement_declining"]


@pytest.fixture(scope="module")
def mart(spark):
    """A small mart, made up for the test. The letters name the segments of a row by their initials."""
    rows = [
        ("A", True, "premium", "active", 0.5, 4, "2024-03-31", "he"),
        ("B", True, "premium", "active", 0.25, 2, "2024-03-01", "a"),
        ("B", True, "basic", "active", 0.0, 0, "2024-03-01", "u"),
        ("C", True, "basic", "active", 0.25, 6, "2024-04-01", ""),
        ("D", True, None, None, 1.5, 8, None, "au"),
        ("E", False, "trial", "churned", 1.0, 9, "2024-03-01", "hauwe"),
    ]
    rows = [(*row[:6], row[6] and dt.date.fromisoformat(row[6]), *[initial in row[7] for initial in "hauwe"]) for row in rows]
    schema = "customer_id string, is_eligible boolean, subscription_plan string, subscription_status string, campaign_open_rate_last_60_days double, active_days_last_14_days long, signup_date date"
    return spark.createDataFrame(rows, schema + "".join(f", {flag} boolean" for flag in FLAGS))


def test_headline_numbers(mart):
    assert rows_of_spark(ops.kpis(ops.audience(mart))) == [(4, 0.25, 0.5, 3.0)]
    assert rows_of_spark(ops.kpis(ops.audience(mart, plans=["basic"], min_open_rate=0.1))) == [(1, 0.25, 0.0, 6.0)]
    assert rows_of_spark(ops.kpis(ops.audience(mart, segment="is_at_risk_dormant"))) == [(1, 0.25, 1.0, 2.0)]
    by_plan = {row[0]: row[1:] for row in rows_of_spark(ops.kpis_by_plan(mart))}
    assert by_plan == {
        "premium": (2, 0.375, 3.0, 1, 1, 0, 0, 1),
        "basic": (2, 0.125, 3.0, 0, 0, 1, 0, 0),
        None: (1, 1.5, 8.0, 0, 1, 1, 0, 0),
    }


def test_facets_are_those_of_eligible_rows(mart):
    assert rows_of_spark(ops.facets(mart)) == [("subscription_plan", "basic"), ("subscription_plan", "premium"), ("subscription_status", "active")]


def test_reach_and_overlap_count_eligible_customers(mart):
    assert [row[1] for row in rows_of_spark(ops.reach(mart))] == [1, 2, 2, 0, 1]
    pairs = {(a, b): n for a, b, n in rows_of_spark(ops.overlap(mart))}
    assert len(pairs) == 15
    assert {pair: n for pair, n in pairs.items() if n} == {
        ("high_value_engaged", "high_value_engaged"): 1,
        ("engagement_declining", "high_value_engaged"): 1,
        ("engagement_declining", "engagement_declining"): 1,
        ("at_risk_dormant", "at_risk_dormant"): 2,
        ("at_risk_dormant", "upgrade_candidate"): 1,
        ("upgrade_candidate", "upgrade_candidate"): 2,
    }


def test_cohorts_by_signup_month(mart):
    found = {row[:2]: row[2:] for row in rows_of_spark(ops.cohorts(mart.where("is_eligible")))}
    assert found == {
        ("2024-03-01", "premium"): (2, 1, 1, 0, 0, 1),
        ("2024-03-01", "basic"): (1, 0, 0, 1, 0, 0),
        ("2024-04-01", "basic"): (1, 0, 0, 0, 0, 0),
        (None, None): (1, 0, 1, 1, 0, 0),
    }


def test_transitions_between_two_marts(mart):
    later = mart.where("customer_id <> 'A'").withColumn("is_at_risk_dormant", F.col("customer_id") == "C")
    tagged = mart.withColumn("later", F.lit(False)).unionByName(later.withColumn("later", F.lit(True)))
    found = {row[0]: row[1:] for row in rows_of_spark(ops.transitions(tagged))}
    assert found == {
        "high_value_engaged": (0, 1, 1),
        "at_risk_dormant": (1, 3, 0),
        "upgrade_candidate": (0, 0, 3),
        "winback_target": (0, 0, 1),
        "engagement_declining": (0, 1, 1),
    }


def test_conversion_by_segment(spark, mart):
    sends = [("A", "x", "delivered"), ("A", "x", "delivered"), ("A", "x", "opened"), ("B", "x", "delivered"), ("B", "x", "clicked"), ("E", "x", "delivered"), ("C", "y", "opened"), (None, "x", "opened"), ("A", None, "opened"), ("A", "y", "sent")]
    found = ops.conversion_by_segment(mart, spark.createDataFrame(sends, "customer_id string, campaign_id string, interaction_type string"))
    assert {row[:2]: row[2:] for row in rows_of_spark(found)} == {
        ("x", "all_eligible"): (2, 1, 1, 0.5, 0.5),
        ("x", "high_value_engaged"): (1, 1, 0, 1.0, 0.0),
        ("x", "engagement_declining"): (1, 1, 0, 1.0, 0.0),
        ("x", "at_risk_dormant"): (1, 0, 1, 0.0, 1.0),
        ("x", "upgrade_candidate"): (1, 0, 1, 0.0, 1.0),
        ("y", "all_eligible"): (0, 1, 0, 0.0, 0.0),
    }


def _brute_filter(rows, plans, statuses, min_rate, segment):
    out = []
    for r in rows:
        if not r["is_eligible"]:
            continue
        if plans is not None and r["subscription_plan"] not in plans:
            continue
        if statuses is not None and r["subscription_status"] not in statuses:
            continue
        if plans is None and r["subscription_plan"] is None:
            continue
        if statuses is None and r["subscription_status"] is None:
            continue
        if r["campaign_open_rate_last_60_days"] < min_rate:
            continue
        if segment and not r[segment]:
            continue
        out.append(tuple(r))
    return sorted(out, key=repr)


def test_legal_ground_mix_counts_each_ground_once_per_customer(spark):
    from audiencelab.operators.consent import legal_ground_mix

    # Made-up ids and grounds for the test.
    mart = spark.createDataFrame(
        [("C1", True), ("C1", True), ("C2", True), ("C3", True), ("C4", False)],
        "customer_id string, is_eligible boolean",
    )
    grants = spark.createDataFrame(
        [("C1", "P1"), ("C1", "P1"), ("C1", "P2"), ("C1", "P3"), ("C2", "P3"), ("C3", "P4"), ("C4", "P1"),
         (None, "P1"), ("C2", None), ("C5", "P1")],
        "customer_id string, purpose_code string",
    )
    lookup = spark.createDataFrame(
        [("P1", "consent"), ("P2", "consent"), ("P3", "legitimate_interest"), ("P4", None), ("P9", "contract")],
        "purpose_code string, legal_ground string",
    )
    got = {r["legal_ground"]: tuple(r)[1:] for r in legal_ground_mix(mart, grants, lookup).collect()}
    assert got == {
        "consent": (1, 3, 1 / 3),
        "legitimate_interest": (2, 3, 2 / 3),
        None: (1, 3, 1 / 3),
    }
    empty = legal_ground_mix(mart.where("false"), grants, lookup)
    assert empty.count() == 0
