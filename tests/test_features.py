"""Feature jobs against expected-result SQL and customers worked out by hand, on regular and deliberately odd data."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from audiencelab.plans.features import jobs
from audiencelab.sqltext import available_sql, expected_sql
from oracle import assert_same, duck

PKG = "audiencelab.plans.features"

SQL_JOBS = available_sql(PKG)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql(spark, request, dataset, name):
    source = request.getfixturevalue(dataset)
    assert_same(getattr(jobs, name)(spark, source), duck(source), expected_sql(PKG, name))


def _marts_by_hand(source, anchor, mode="asof"):
    """Metrics and flags of each staged customer row, worked out one customer at a time.

    Live windows have no end. The preview keeps every row, sees 90 days only,
    wants a marketing consent, and pads ids before it looks for one.
    """
    con = duck(source)
    read = lambda table, columns: con.execute(f"SELECT {columns} FROM {table}").fetchall()
    events, sends = defaultdict(list), defaultdict(list)
    for customer, kind, ts in read("product_events", "customer_id, lower(event_type), event_ts"):
        events[customer].append((kind, ts))
    for customer, stage, ts in read("campaign_interactions", "customer_id, lower(interaction_type), interaction_ts"):
        sends[customer].append((stage, ts))
    codes = {code for (code,) in read("consent_purpose_code", "purpose_code")} - {None}
    if mode == "preview":
        codes = {"PP_011", "PP_012", "PP_013", "PP_014"}
    width = 6 if mode == "preview" else 0
    consenting = {"CUST_" + c.strip(" ").rjust(width, "0") for c, code in read("consent_registry", "customer_id, purpose_code") if c and code in codes}
    ended = lambda ts: mode == "live" or ts <= anchor
    since = lambda days: anchor - dt.timedelta(days=days)
    found = {}
    for customer, plan, status, changed in read("customers", "customer_id, lower(subscription_plan), lower(subscription_status), status_change_date"):
        eligible = status == "active" and customer in consenting
        if not eligible and mode != "preview":
            continue
        own = [(kind, ts) for kind, ts in events[customer] if ts and (mode != "preview" or since(90) <= ts <= anchor)]
        logins = lambda days: sum(kind == "login" and since(days) <= ts and ended(ts) for kind, ts in own)
        tickets = sum(kind == "support_ticket" and since(90) <= ts and ended(ts) for kind, ts in own)
        recent = {ts.date() for _, ts in own if since(14) <= ts and ended(ts)}
        prior = {ts.date() for _, ts in own if since(28) <= ts < since(14)}
        idle = (anchor.date() - max(ts for _, ts in own).date()).days if own else None
        if mode == "preview":
            idle = (anchor - max(ts for _, ts in own)).days if own else 999
        stages = Counter(stage for stage, ts in sends[customer] if ts and since(60) <= ts and ended(ts))
        rate = stages["opened"] / stages["delivered"] if stages["delivered"] else 0.0
        activity = len(recent) if mode == "live" else logins(14)
        found[customer, plan, status, changed] = {
            "days_since_last_activity": idle,
            "logins_last_30_days": logins(90 if mode == "preview" else 30),
            "active_days_last_14_days": len(recent),
            "is_eligible": eligible,
            "is_high_value_engaged": eligible and plan == "premium" and activity >= 5 and rate > 0.3,
            "is_at_risk_dormant": eligible and idle is not None and 30 <= idle <= 60,
            "is_upgrade_candidate": eligible and plan in ("basic", "standard") and logins(90 if mode == "preview" else 30) >= 10 and tickets == 0,
            "is_winback_target": status == "churned" and changed is not None and changed >= since(90).date() and rate > 0.2,
            "is_engagement_declining": eligible and len(recent) < len(prior) / 2,
        }
    return found


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("as_of", ["2025-06-30", "2025-03-15"])
def test_segments_match_customers_worked_out_one_by_one(spark, request, dataset, as_of):
    source = request.getfixturevalue(dataset)
    _assert_mart(jobs.segments_asof(spark, source, as_of_date=as_of), _marts_by_hand(source, dt.datetime.fromisoformat(as_of)))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_live_and_preview_segments_match_customers_worked_out_one_by_one(spark, request, dataset):
    source, now = request.getfixturevalue(dataset), "2025-06-30 12:00:00"
    _assert_mart(jobs.segments_live(spark, source, now=now), _marts_by_hand(source, dt.datetime.fromisoformat(now), "live"))
    _assert_mart(jobs.segments_preview(spark, source), _marts_by_hand(source, dt.datetime(2025, 6, 30), "preview"))


def _assert_mart(mart, expected):
    rows = [r.asDict() for r in mart.collect()]
    key = lambda r: (r["customer_id"], r["subscription_plan"], r["subscription_status"], r["status_change_date"])
    assert {key(r) for r in rows} == set(expected)
    for row in rows:
        assert {name: row[name] for name in expected[key(row)]} == expected[key(row)], row["customer_id"]
