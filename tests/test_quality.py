"""Quality jobs against expected-result SQL, and checks that find faults planted in the input."""

import pytest
from pyspark.sql import functions as F

from audiencelab.operators import quality as q
from audiencelab.plans.quality import jobs
from audiencelab.sqltext import available_sql, expected_sql
from oracle import assert_same, duck, rows_of_spark

PKG = "audiencelab.plans.quality"
NOW = "2025-06-30 12:00:00"
TAKES_NOW = {"dq_metric_ranges", "dq_segment_rules", "dq_exclusive_segments", "dq_source_freshness"}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", available_sql(PKG))
def test_job_matches_sql(spark, request, dataset, name):
    source = request.getfixturevalue(dataset)
    if name in TAKES_NOW:
        df = getattr(jobs, name)(spark, source, now=NOW)
        sql = expected_sql(PKG, name, now=NOW)
    else:
        df = getattr(jobs, name)(spark, source)
        sql = expected_sql(PKG, name)
    assert_same(df, duck(source), sql)


@pytest.mark.parametrize("now,expected", [
    ("2025-07-15 00:00:00", None),
])
def test_freshness_grades(spark, sf001, now, expected):
    rows = {r["source"]: r for r in jobs.dq_source_freshness(spark, sf001, now=now).collect()}
    assert set(rows) == {"product_events", "campaign_interactions", "consent_registry"}
    for r in rows.values():
        age = r["age_seconds"]
        assert r["status"] == ("pass" if age <= 86400 else "warn" if age <= 172800 else "error")


def test_freshness_boundaries(spark):
    import datetime as dt

    newest = dt.datetime(2025, 1, 1, 0, 0, 0)
    df = spark.createDataFrame([(newest,)], "ts timestamp_ntz")
    empty = spark.createDataFrame([], "ts timestamp_ntz")
    for hours, status in [(24, "pass"), (48, "warn"), (49, "error"), (-1, "pass")]:
        now = newest + dt.timedelta(hours=hours)
        out = q.freshness({"s": (df, "ts"), "e": (empty, "ts")}, now).collect()
        got = {r["source"]: (r["age_seconds"], r["status"]) for r in out}
        assert got["s"] == (hours * 3600, status)
        assert got["e"] == (None, "error")


def test_fractional_future_age_rounds_down(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0, 0, 500000),)], "ts timestamp_ntz")
    out = q.freshness({"s": (df, "ts")}, dt.datetime(2025, 1, 1)).collect()
    assert out[0]["age_seconds"] == -1


def test_checks_find_planted_faults(spark):
    # made-up rows for the test: a repeated key, a NULL key, an unknown type and an orphan
    customers = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    events = spark.createDataFrame(
        [("e1", "C1", "login"), ("e1", "C1", "login"), (None, "C2", "oops"), ("e3", "C9", None)],
        "event_id string, customer_id string, event_type string",
    )
    assert rows_of_spark(q.duplicate_values(events, "event_id")) == [("e1", 2)]
    assert sorted(rows_of_spark(q.null_counts(events, ["event_id", "event_type"]))) == [("event_id", 1), ("event_type", 1)]
    assert rows_of_spark(q.unexpected_values(events, "event_type", ["login"])) == [("oops", 1)]
    assert rows_of_spark(q.orphans(events, "customer_id", customers, "customer_id")) == [("C9", 1)]


def test_rule_checks_report_forced_flags(spark, sf001):
    import datetime as dt

    from audiencelab.operators import metrics as m
    from audiencelab.plans.context import AudienceBuild

    now = dt.datetime(2025, 6, 30, 12)
    mart = AudienceBuild.from_dir(spark, sf001).segments(now, m.LIVE)
    forced = mart.withColumns({c: F.lit(True) for c in [
        "is_high_value_engaged", "is_at_risk_dormant", "is_upgrade_candidate", "is_winback_target", "is_engagement_declining"
    ]})
    violations = q.segment_rule_violations(forced, now)
    names = {r["segment_name"] for r in violations.collect()}
    assert names == {"high_value_engaged", "at_risk_dormant", "upgrade_candidate", "winback_target", "engagement_declining"}
    assert q.segment_rule_violations(mart, now).count() == 0
    churned = mart.withColumn("subscription_status", F.lit("churned")).withColumn("is_high_value_engaged", F.lit(True))
    assert q.exclusive_violations(churned).count() == mart.count()


def test_suite_has_forty_checks_consistent_with_single_checks(spark, odd):
    rows = jobs.dq_suite(spark, odd, now=NOW).collect()
    assert len(rows) == 40
    assert len({(r["check"], r["table_name"], r["column_name"]) for r in rows}) == 40
    by = {(r["check"], r["table_name"], r["column_name"]): r for r in rows}
    for r in rows:
        assert r["status"] == ("fail" if r["failures"] > 0 else "pass")
    unique = {r["table_name"]: r for r in jobs.dq_unique(spark, odd).collect()}
    dup_counts = {}
    for r in jobs.dq_unique(spark, odd).collect():
        dup_counts[r["table_name"]] = dup_counts.get(r["table_name"], 0) + 1
    for table, col in [("stg_customers", "customer_id"), ("stg_product_events", "event_id")]:
        assert by[("unique", table, col)]["failures"] == dup_counts.get(table, 0)
    rel = jobs.dq_relationships(spark, odd).groupBy("relationship").agg(F.sum("n").alias("n")).collect()
    rel = {r["relationship"]: r["n"] for r in rel}
    assert by[("relationships", "stg_product_events", "customer_id")]["failures"] == rel.get("events_customer", 0)
    ranges = jobs.dq_metric_ranges(spark, odd, now=NOW).count()
    assert by[("dq_metric_ranges", "int_customer_metrics", None)]["failures"] == ranges
    assert unique is not None


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_quarantine_matches_sql_and_leaves_clean_tables(spark, request, tmp_path, dataset):
    from audiencelab.sources.warehouse import Warehouse

    source = request.getfixturevalue(dataset)
    out = jobs.staging_quarantine(spark, source, warehouse_dir=str(tmp_path / "wh"))
    assert_same(out, duck(source), expected_sql(PKG, "staging_quarantine"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    bad_rows = {(r[0], r[1]) for r in rows_of_spark(out)}
    for table in ["stg_customers", "stg_product_events", "stg_campaign_interactions", "stg_consent_registry"]:
        total = spark.read.parquet(f"{source}/{table[4:] if table != 'stg_consent_registry' else 'consent_registry'}.parquet").count()
        clean = wh.read("staging", table).count()
        assert clean == total - len({r for t, r in bad_rows if t == table})


def test_quarantine_finds_few_failing_keys_without_shuffling_whole_rows(spark, sf001):
    from audiencelab.plans.context import AudienceBuild

    flagged = jobs.quarantine_reasons(AudienceBuild.from_dir(spark, sf001))
    for table in ("stg_customers", "stg_product_events", "stg_campaign_interactions", "stg_consent_registry"):
        plan = flagged[table]._jdf.queryExecution().executedPlan().toString()
        assert not any(f"hashpartitioning({key}#" in plan for key in ("customer_id", "event_id", "interaction_id"))


def test_grouped_suite_equals_checks_one_by_one(spark, odd):
    from audiencelab.plans.context import AudienceBuild, as_of_anchor

    build = AudienceBuild.from_dir(spark, odd)
    now = as_of_anchor(NOW)
    separate = jobs.feature_tables(build, as_of_anchor("2025-06-30"), now)
    stored = jobs.materialized_feature_tables(build, as_of_anchor("2025-06-30"), now)
    for name in separate:
        assert sorted(rows_of_spark(stored[name]), key=repr) == sorted(rows_of_spark(separate[name]), key=repr)
    tables = {**build.staged(), **separate}
    one_by_one = [
        tuple(jobs.check_frame(c, t, col, fn(tables, now)).collect()[0]) for c, t, col, _, fn in jobs.suite_checks()
    ]
    grouped = [tuple(r)[:4] for r in jobs.dq_suite(spark, odd, now=NOW).collect()]
    assert sorted(grouped, key=repr) == sorted(one_by_one, key=repr)


def test_metric_ranges_equal_a_recount_of_both_tables(spark, sf001):
    from audiencelab.plans.features import jobs as features

    tables = {
        "int_customer_metrics": features.customer_metrics_live(spark, sf001, now=NOW),
        "int_customer_metrics_date": features.customer_metrics_asof(spark, sf001),
    }
    expected = [
        (name, r["customer_id"])
        for name, rows in tables.items()
        for r in rows.collect()
        if max(r["active_days_last_14_days"], r["active_days_prior_14_days"]) > 14 or r["campaign_open_rate_last_60_days"] > 1
    ]
    got = [tuple(r) for r in jobs.dq_metric_ranges(spark, sf001, now=NOW).collect()]
    assert sorted(got) == sorted(expected) != []
