"""Invariants of the metrics and marts, and generated events against a brute force.

Generated rows are made up for the test.
"""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from audiencelab.operators import metrics as m
from audiencelab.operators.segments import FLAG_ORDER
from audiencelab.plans.context import AudienceBuild, as_of_anchor
from audiencelab.sources.tables import RawSources
from oracle import rows_of_spark

T = dt.datetime(2025, 6, 30)
EVENTS = "event_id string, customer_id string, event_type string, event_ts timestamp_ntz, event_properties string"
CUSTOMERS = (
    "customer_id string, email string, phone_number string, signup_date date, subscription_plan string, "
    "subscription_status string, status_change_date date"
)


def test_one_metrics_row_per_customer_and_flags_never_null(spark, odd):
    build = AudienceBuild.from_dir(spark, odd)
    ids = build.customers.select("customer_id").distinct().count()
    for mode, anchor in ((m.ASOF, T), (m.LIVE, T + dt.timedelta(hours=12)), (m.PREVIEW, T)):
        metrics = build.metrics(anchor, mode)
        assert metrics.count() == ids == metrics.select("customer_id").distinct().count()
        mart = build.segments(anchor, mode)
        nulls = mart.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FLAG_ORDER]).collect()[0]
        assert all(v == 0 for v in nulls)


def test_repeated_grants_and_repartitioned_inputs_change_nothing(spark, odd):
    raw = RawSources.from_dir(spark, odd)
    base = rows_of_spark(AudienceBuild(spark, raw).segments(as_of_anchor("2025-06-30")))
    changed = RawSources(
        customers=raw.customers.repartition(3),
        product_events=raw.product_events.repartition(7, "event_ts"),
        campaign_interactions=raw.campaign_interactions.repartition(5),
        consent_registry=raw.consent_registry.unionByName(raw.consent_registry),
        consent_purpose_code=raw.consent_purpose_code,
    )
    again = rows_of_spark(AudienceBuild(spark, changed).segments(as_of_anchor("2025-06-30")))
    assert Counter(again) == Counter(base)


def _brute(events, anchor):
    """Metrics of one customer by direct reading of the definitions."""
    start = {n: anchor - dt.timedelta(days=n) for n in (14, 28, 30, 90)}
    in_w = [(k, ts) for k, ts in events if ts is not None]
    logins30 = sum(1 for k, ts in in_w if k == "login" and start[30] <= ts <= anchor)
    logins14 = sum(1 for k, ts in in_w if k == "login" and start[14] <= ts <= anchor)
    tickets = sum(1 for k, ts in in_w if k == "support_ticket" and start[90] <= ts <= anchor)
    recent = len({ts.date() for _, ts in in_w if start[14] <= ts <= anchor})
    prior = len({ts.date() for _, ts in in_w if start[28] <= ts < start[14]})
    last = max((ts for _, ts in in_w), default=None)
    recency = None if last is None else (anchor.date() - last.date()).days
    return (logins30, logins14, recency, tickets, recent, prior)


event_kinds = st.sampled_from(["login", "support_ticket", "feature_use", "login "])
stamps = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2025, 3, 1), max_value=dt.datetime(2025, 7, 14)),
    st.sampled_from([T, T - dt.timedelta(days=14), T - dt.timedelta(days=28), T - dt.timedelta(days=30)]),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(event_kinds, stamps), max_size=25))
def test_generated_events_match_the_definitions(spark, events):
    rows = [(f"e{i}", "C1", kind, ts, None) for i, (kind, ts) in enumerate(events)]
    customers = spark.createDataFrame([("C1", None, None, None, "basic", "active", None)], CUSTOMERS)
    ev = spark.createDataFrame(rows, EVENTS)
    ix = spark.createDataFrame([], "interaction_id string, customer_id string, campaign_id string, channel string, "
                               "interaction_type string, interaction_ts timestamp_ntz")
    got = m.customer_metrics(customers, ev, ix, T, m.ASOF).collect()[0]
    assert (
        got["logins_last_30_days"],
        got["logins_last_14_days"],
        got["days_since_last_activity"],
        got["support_tickets_last_90_days"],
        got["active_days_last_14_days"],
        got["active_days_prior_14_days"],
    ) == _brute(events, T)
