"""Hand-derived boundary cases of the metrics, flags and consent ids.

All rows here are made up for the test. The anchor is 2025-06-30 00:00:00, so
the windows start on 06-16 (14 days), 06-02 (28), 05-31 (30), 05-01 (60)
and 04-01 (90).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from audiencelab.functions.rules import ASOF_RULES, flag, winback_rule
from audiencelab.operators import metrics as m
from audiencelab.operators.consent import consenting_any_purpose, consenting_for_codes
from audiencelab.operators.segments import customer_profile, segment_mart
from audiencelab.operators.staging import stage_consent

T = dt.datetime(2025, 6, 30)
NOW = dt.datetime(2025, 6, 30, 12)
EVENTS = "event_id string, customer_id string, event_type string, event_ts timestamp_ntz, event_properties string"
INTERACTIONS = (
    "interaction_id string, customer_id string, campaign_id string, channel string, "
    "interaction_type string, interaction_ts timestamp_ntz"
)
CUSTOMERS = (
    "customer_id string, email string, phone_number string, signup_date date, subscription_plan string, "
    "subscription_status string, status_change_date date"
)


def _events(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", cid, kind, ts, None) for i, (cid, kind, ts) in enumerate(rows)], EVENTS
    )


def _ix(spark, rows):
    return spark.createDataFrame(
        [(f"i{i}", cid, "CMP_0001", "email", kind, ts) for i, (cid, kind, ts) in enumerate(rows)], INTERACTIONS
    )


def _customers(spark, ids, status="active", plan="premium", changed=None):
    return spark.createDataFrame(
        [(c, f"{c}@example.com", None, dt.date(2024, 1, 1), plan, status, changed) for c in ids], CUSTOMERS
    )


def _metrics(spark, events, interactions=(), mode=m.ASOF, anchor=T, ids=("C1",)):
    df = m.customer_metrics(_customers(spark, ids), _events(spark, events), _ix(spark, list(interactions)), anchor, mode)
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_login_window_edges(spark):
    rows = [("C1", "login", dt.datetime(2025, 5, 30, 23, 59, 59)), ("C1", "login", dt.datetime(2025, 5, 31))]
    assert _metrics(spark, rows)["C1"]["logins_last_30_days"] == 1
    assert _metrics(spark, rows, mode=m.PREVIEW)["C1"]["logins_last_30_days"] == 2


def test_anchor_inclusive_and_live_open_end(spark):
    rows = [("C1", "login", T), ("C1", "login", T + dt.timedelta(seconds=1))]
    assert _metrics(spark, rows)["C1"]["logins_last_30_days"] == 1
    assert _metrics(spark, rows, mode=m.LIVE, anchor=T)["C1"]["logins_last_30_days"] == 2


def test_first_day_of_recent_window(spark):
    got = _metrics(spark, [("C1", "feature_use", dt.datetime(2025, 6, 16))])["C1"]
    assert (got["active_days_last_14_days"], got["active_days_prior_14_days"]) == (1, 0)


@pytest.mark.parametrize(
    "last,asof,preview",
    [
        (dt.datetime(2025, 5, 31, 23), 30, 29),
        (dt.datetime(2025, 5, 1), 60, 60),
        (dt.datetime(2025, 4, 30), 61, 61),
    ],
)
def test_recency_calendar_and_elapsed(spark, last, asof, preview):
    assert _metrics(spark, [("C1", "login", last)])["C1"]["days_since_last_activity"] == asof
    assert _metrics(spark, [("C1", "login", last)], mode=m.PREVIEW)["C1"]["days_since_last_activity"] == preview


def test_later_events_make_recency_negative_unless_bounded(spark):
    rows = [("C1", "login", dt.datetime(2025, 5, 20)), ("C1", "login", dt.datetime(2025, 7, 2))]
    assert _metrics(spark, rows)["C1"]["days_since_last_activity"] == -2
    assert _metrics(spark, rows, mode=m.ASOF_BOUNDED)["C1"]["days_since_last_activity"] == 41


def test_no_events_defaults(spark):
    got = _metrics(spark, [("C2", "login", T)], ids=("C1",))["C1"]
    assert got["logins_last_30_days"] == 0 and got["days_since_last_activity"] is None
    assert got["campaign_open_rate_last_60_days"] == 0.0
    preview = _metrics(spark, [("C2", "login", T)], ids=("C1",), mode=m.PREVIEW)["C1"]
    assert preview["days_since_last_activity"] == 999


def test_fifteen_active_days_are_not_clamped(spark):
    rows = [("C1", "login", dt.datetime(2025, 6, 16) + dt.timedelta(days=d)) for d in range(15)]
    assert _metrics(spark, rows)["C1"]["active_days_last_14_days"] == 15


def test_open_rate_without_deliveries_and_above_one(spark):
    opened = [("C1", "opened", dt.datetime(2025, 6, 20))] * 2
    assert _metrics(spark, [], opened)["C1"]["campaign_open_rate_last_60_days"] == 0.0
    three_of_two = [("C1", "opened", dt.datetime(2025, 6, 20))] * 3 + [("C1", "delivered", dt.datetime(2025, 6, 20))] * 2
    got = _metrics(spark, [], three_of_two)["C1"]
    assert got["campaign_open_rate_last_60_days"] == 1.5
    assert got["campaign_open_rate_last_60_days_percentage"] == 150.0


def _mart(spark, events, interactions, status="active", plan="premium", changed=None, keep="all"):
    customers = _customers(spark, ["C1"], status, plan, changed)
    metrics = m.customer_metrics(customers, _events(spark, events), _ix(spark, interactions), T, m.ASOF)
    consenting = spark.createDataFrame([("C1",)], "customer_id string")
    profile = customer_profile(customers, metrics, consenting)
    return segment_mart(profile, T, m.ASOF, keep=keep).collect()[0].asDict()


def test_high_value_needs_a_strict_rate(spark):
    logins = [("C1", "login", dt.datetime(2025, 6, 20))] * 5
    good = [("C1", "delivered", dt.datetime(2025, 6, 20))] * 3 + [("C1", "opened", dt.datetime(2025, 6, 20))] * 1
    assert _mart(spark, logins, good)["is_high_value_engaged"]
    exact = [("C1", "delivered", dt.datetime(2025, 6, 20))] * 10 + [("C1", "opened", dt.datetime(2025, 6, 20))] * 3
    assert not _mart(spark, logins, exact)["is_high_value_engaged"]


@pytest.mark.parametrize("recent,expected", [(2, False), (1, True)])
def test_declining_is_strictly_below_half(spark, recent, expected):
    prior = [("C1", "login", dt.datetime(2025, 6, 3 + d)) for d in range(4)]
    now = [("C1", "login", dt.datetime(2025, 6, 20 + d)) for d in range(recent)]
    assert _mart(spark, prior + now, [])["is_engagement_declining"] is expected


@pytest.mark.parametrize("changed,expected", [(dt.date(2025, 4, 1), True), (dt.date(2025, 3, 31), False), (None, False)])
def test_winback_date_limit(spark, changed, expected):
    opens = [("C1", "delivered", dt.datetime(2025, 6, 20))] * 4 + [("C1", "opened", dt.datetime(2025, 6, 20))]
    row = _mart(spark, [], opens, status="churned", changed=changed)
    assert row["is_winback_target"] is expected
    assert row["is_eligible"] is False


def test_flags_never_null(spark):
    row = _mart(spark, [], [], status=None, plan=None)
    assert all(row[c] is False for c in row if c.startswith("is_"))
    assert flag(winback_rule(ASOF_RULES, T)) is not None


def test_consent_ids_and_rules(spark):
    raw = spark.createDataFrame(
        [("42", "PP_001"), ("1234567", "PP_011"), (None, "PP_011"), (" 000007 ", "pp_012"), ("000008", "PP_999")],
        "customer_id string, purpose_code string",
    ).withColumn("consent_ts", F.lit(None).cast("timestamp_ntz"))
    plain = [r["customer_id"] for r in stage_consent(raw).collect()]
    padded = [r["customer_id"] for r in stage_consent(raw, pad=True).collect()]
    assert plain == ["CUST_42", "CUST_1234567", None, "CUST_000007", "CUST_000008"]
    assert padded == ["CUST_000042", "CUST_1234567", None, "CUST_000007", "CUST_000008"]
    lookup = spark.createDataFrame([("PP_001",), ("PP_011",)], "purpose_code string")
    any_purpose = {r[0] for r in consenting_any_purpose(stage_consent(raw), lookup).collect()}
    assert any_purpose == {"CUST_42", "CUST_1234567"}
    marketing = {r[0] for r in consenting_for_codes(stage_consent(raw, pad=True)).collect()}
    assert marketing == {"CUST_1234567"}
