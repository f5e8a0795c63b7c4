"""Writing jobs: versioned layers, keyed merges, views, snapshots, exports and the full build."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from audiencelab.operators.upsert import merge_keyed
from audiencelab.plans.features import jobs as features
from audiencelab.plans.publish import build as full
from audiencelab.plans.publish import jobs
from audiencelab.sources.warehouse import Warehouse
from oracle import duck, rows_of_spark


def _expected_merge(spark, source, dates, delete_missing=False):
    mart = {}
    for d in dates:
        rows = rows_of_spark(features.segments_asof(spark, source, as_of_date=d))
        counts = Counter(r[0] for r in rows)
        unique = {r[0]: r for r in rows if counts[r[0]] == 1}
        mart = unique if delete_missing else {**mart, **unique}
    return Counter(mart.values())


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_asof_merge_keeps_unmatched_and_is_idempotent(spark, request, tmp_path, dataset):
    source = request.getfixturevalue(dataset)
    wh = str(tmp_path / "wh")
    out = jobs.segments_asof_merge(spark, source, warehouse_dir=wh)
    assert Counter(rows_of_spark(out)) == _expected_merge(spark, source, ["2025-05-31", "2025-06-30"])
    again = jobs.segments_asof_merge(spark, source, dates=["2025-06-30"], warehouse_dir=wh)
    assert Counter(rows_of_spark(again)) == Counter(rows_of_spark(out))
    assert Warehouse(spark, wh).versions("features", "fct_customer_segments_date") == [0, 1, 2]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_delete_missing_leaves_only_latest_unique_rows(spark, request, tmp_path, dataset):
    source = request.getfixturevalue(dataset)
    out = jobs.upsert_delete_missing(spark, source, warehouse_dir=str(tmp_path / "wh"))
    assert Counter(rows_of_spark(out)) == _expected_merge(spark, source, ["2025-05-31", "2025-06-30"], delete_missing=True)


def test_live_merge_two_clocks(spark, sf001, tmp_path):
    nows = ["2025-06-16 12:00:00", "2025-06-30 12:00:00"]
    out = jobs.segments_live_merge(spark, sf001, nows=nows, warehouse_dir=str(tmp_path / "wh"))
    mart = {}
    for now in nows:
        rows = rows_of_spark(features.segments_live(spark, sf001, now=now))
        counts = Counter(r[0] for r in rows)
        mart.update({r[0]: r for r in rows if counts[r[0]] == 1})
    assert Counter(rows_of_spark(out)) == Counter(mart.values())


def test_generic_upsert_quarantines_repeated_and_null_keys(spark):
    # made-up rows for the test
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("d", 40), ("c", 30), ("c", 31), (None, 0)], "k string, v int")
    merged, quarantined = merge_keyed(target, source, ["k"])
    assert sorted(rows_of_spark(merged)) == [("a", 1), ("b", 20), ("c", 3), ("d", 40)]
    rejected = [("c", 30, "duplicate_key"), ("c", 31, "duplicate_key"), (None, 0, "null_key")]
    assert sorted(rows_of_spark(quarantined), key=repr) == sorted(rejected, key=repr)
    again, _ = merge_keyed(merged, source, ["k"])
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(merged))
    created, _ = merge_keyed(None, source, ["k"])
    assert sorted(rows_of_spark(created)) == [("b", 20), ("d", 40)]


def test_layer_builds_and_views(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    counts = {r["table_name"]: r["rows"] for r in jobs.staging_build(spark, sf001, warehouse_dir=wh).collect()}
    raw = {"stg_customers": "customers", "stg_product_events": "product_events",
           "stg_campaign_interactions": "campaign_interactions", "stg_consent_registry": "consent_registry",
           "stg_consent_purpose_code": "consent_purpose_code"}
    con = duck(sf001)
    for staged, name in raw.items():
        assert counts[staged] == con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
    asof = jobs.metrics_asof_build(spark, sf001, warehouse_dir=wh)
    assert Counter(rows_of_spark(asof)) == Counter(rows_of_spark(features.customer_metrics_asof(spark, sf001)))
    views = {r["view_name"]: r["rows"] for r in jobs.shared_views_publish(
        spark, sf001, now="2025-06-30 12:00:00", warehouse_dir=wh).collect()}
    assert views["shared_int_customer_metrics_date"] == asof.count()
    assert views["shared_fct_customer_segments_date"] == spark.table(f"{Warehouse(spark, wh).database('features')}.fct_customer_segments_date").count()
    rebuilt = jobs.metrics_asof_build(spark, sf001, as_of_date="2025-05-31", warehouse_dir=wh)
    view_rows = spark.table(f"{Warehouse(spark, wh).database('shared')}.shared_int_customer_metrics_date")
    assert Counter(rows_of_spark(view_rows)) == Counter(rows_of_spark(rebuilt))


def test_backfill_snapshots_and_rerun_of_one_date(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    dates = ["2025-04-30", "2025-05-31", "2025-06-30"]
    out = jobs.segment_backfill(spark, sf001, dates=dates, warehouse_dir=wh)
    expected = Counter()
    for d in dates:
        expected.update(rows_of_spark(features.segments_asof(spark, sf001, as_of_date=d)))
    assert Counter(rows_of_spark(out)) == expected
    again = jobs.segment_backfill(spark, sf001, dates=["2025-05-31"], warehouse_dir=wh)
    assert Counter(rows_of_spark(again)) == Counter(rows_of_spark(features.segments_asof(spark, sf001, as_of_date="2025-05-31")))
    stored = Warehouse(spark, wh)
    assert sum((Counter(rows_of_spark(stored.read("features", jobs.snapshot_table(d)))) for d in dates), Counter()) == expected
    assert [len(stored.versions("features", jobs.snapshot_table(d))) for d in dates] == [1, 2, 1]


def test_export_job_falls_back_to_preview(spark, sf001, tmp_path):
    out = jobs.audience_export_job(spark, sf001, export_path=str(tmp_path / "missing.csv"),
                                   download_path=str(tmp_path / "dl.csv"))
    mart = features.segments_preview(spark, sf001)
    cols, preview = mart.columns, rows_of_spark(mart)
    idx = {c: i for i, c in enumerate(cols)}
    expected = [r for r in preview if r[idx["is_eligible"]] and r[idx["subscription_status"]] == "active"
                and r[idx["subscription_plan"]] is not None and r[idx["campaign_open_rate_last_60_days"]] >= 0.2]
    assert out.columns == cols
    assert Counter(rows_of_spark(out)) == Counter(expected)
    label = jobs.scan_segment_export(spark, sf001, export_path=str(tmp_path / "missing.csv")).collect()[0]
    assert label["source_label"] == "local seed preview" and label["rows"] == len(preview)


def test_full_build_resumes_to_the_same_state(spark, odd, tmp_path, monkeypatch):
    now = "2025-06-30 12:00:00"
    first = sorted(rows_of_spark(full.full_build(spark, odd, now=now, warehouse_dir=str(tmp_path / "whole"))))
    assert len(first) == 13 + 40
    stopped = str(tmp_path / "stopped")
    spark.conf.set("audiencelab.now", now)
    check = full.check_frame
    calls = []

    def stop_at_the_tenth(*args):
        calls.append(args)
        if len(calls) == 10:
            raise KeyboardInterrupt
        return check(*args)

    monkeypatch.setattr(full, "check_frame", stop_at_the_tenth)
    with pytest.raises(KeyboardInterrupt):
        full.full_build(spark, odd, warehouse_dir=stopped)
    spark.conf.unset("audiencelab.now")
    # The stopped run goes on at its own clock, without repeating what it had finished.
    assert sorted(rows_of_spark(full.full_build(spark, odd, warehouse_dir=stopped))) == first
    assert Warehouse(spark, stopped).versions("staging", "stg_customers") == [0]
    statuses = {r[0]: r[2] for r in first}
    assert statuses["stg_customers"] == "success"
    assert statuses["unique.stg_customers.customer_id"] == "fail"
    assert statuses["fct_customer_segments_date"] == "skipped"


def test_full_build_runs_everything_on_clean_input(spark, tmp_path):
    import datetime as dt

    # made-up, clean rows for the test: every check passes
    base = str(tmp_path / "clean")
    spark.createDataFrame(
        [("CUST_000001", "a@example.com", "+1555", dt.date(2024, 1, 1), "premium", "active", None)],
        "customer_id string, email string, phone_number string, signup_date date, subscription_plan string, "
        "subscription_status string, status_change_date date",
    ).write.parquet(f"{base}/customers.parquet")
    spark.createDataFrame(
        [("evt_1", "CUST_000001", "login", dt.datetime(2025, 6, 29, 10), "{}")],
        "event_id string, customer_id string, event_type string, event_ts timestamp_ntz, event_properties string",
    ).write.parquet(f"{base}/product_events.parquet")
    spark.createDataFrame(
        [("int_1", "CUST_000001", "CMP_0001", "email", "delivered", dt.datetime(2025, 6, 20))],
        "interaction_id string, customer_id string, campaign_id string, channel string, interaction_type string, "
        "interaction_ts timestamp_ntz",
    ).write.parquet(f"{base}/campaign_interactions.parquet")
    spark.createDataFrame(
        [("000001", "PP_011", dt.datetime(2024, 1, 1))], "customer_id string, purpose_code string, consent_ts timestamp_ntz"
    ).write.parquet(f"{base}/consent_registry.parquet")
    spark.createDataFrame(
        [("Email newsletters and offers", "PP_011", "Consent")], "name string, purpose_code string, legal_ground string"
    ).write.parquet(f"{base}/consent_purpose_code.parquet")
    wh = str(tmp_path / "wh")

    def build():
        rows = rows_of_spark(full.full_build(spark, base, now="2025-06-30 12:00:00", warehouse_dir=wh))
        return {r[0]: (r[2], r[3]) for r in rows}

    events = spark.read.parquet(f"{base}/product_events.parquet").collect()
    schema = spark.read.parquet(f"{base}/product_events.parquet").schema
    spark.createDataFrame(events * 2, schema).write.mode("overwrite").parquet(f"{base}/product_events.parquet")
    broken = build()
    assert broken["unique.stg_product_events.event_id"] == ("fail", 1)
    assert broken["fct_customer_segments_date"] == ("skipped", None)
    # Once the source is repaired, the next run checks it afresh.
    spark.createDataFrame(events, schema).write.mode("overwrite").parquet(f"{base}/product_events.parquet")
    out = build()
    assert all(status in ("success", "pass") for status, _ in out.values())
    assert out["fct_customer_segments_date"] == ("success", 1)
    assert out["shared_fct_customer_segments"] == ("success", 1)


def test_warn_only_checks_do_not_block(spark, odd, tmp_path):
    staging_checks = [
        "unique.stg_customers.customer_id",
        "unique.stg_product_events.event_id",
        "not_null.stg_product_events.customer_id",
        "accepted_values.stg_product_events.event_type",
        "relationships.stg_product_events.customer_id",
        "unique.stg_campaign_interactions.interaction_id",
        "not_null.stg_campaign_interactions.customer_id",
        "accepted_values.stg_campaign_interactions.channel",
        "accepted_values.stg_campaign_interactions.interaction_type",
        "relationships.stg_campaign_interactions.customer_id",
        "not_null.stg_consent_registry.customer_id",
        "not_null.stg_consent_registry.purpose_code",
        "relationships.stg_consent_registry.customer_id",
        "relationships.stg_consent_registry.purpose_code",
        "dq_metric_ranges",
    ]
    out = {r[0]: r[2] for r in rows_of_spark(full.full_build(
        spark, odd, now="2025-06-30 12:00:00", warehouse_dir=str(tmp_path / "wh"), warn_only=staging_checks))}
    assert out["fct_customer_segments_date"] == "success"
    assert out["unique.stg_customers.customer_id"] == "warn"
    assert out["shared_fct_customer_segments"] in ("success", "skipped")
    assert all(status != "fail" or node not in staging_checks for node, status in out.items())


@pytest.mark.parametrize(
    "line",
    [
        '"evt_1","CUST_000001","login","2025-13-45 00:00:00.000000",""',  # a timestamp that does not cast
        '"evt_1","CUST_000001","login"',  # too few fields
        '"evt_1","CUST_000001","login","2025-06-01 00:00:00.000000","{""a"": 1}","extra"',  # too many
    ],
)
def test_malformed_csv_fails_the_read(spark, tmp_path, line):
    from audiencelab.sources.csv import read_csv
    from audiencelab.sources.schemas import PRODUCT_EVENTS

    # made-up, deliberately broken export for the test
    folder = tmp_path / "events"
    folder.mkdir()
    header = "event_id,customer_id,event_type,event_ts,event_properties"
    (folder / "part-0.csv").write_text(f'{header}\n"evt_0","CUST_000002","login","2025-06-01 00:00:00.000000",""\n{line}\n')
    events = read_csv(spark, str(folder), PRODUCT_EVENTS)
    for use in (events.collect, events.count, events.select("event_id").collect):
        with pytest.raises(Exception, match="(?i)malformed|header|parse"):
            use()


def test_line_breaks_in_text_survive_when_asked_for(spark, tmp_path):
    from audiencelab.sources.csv import read_csv, write_csv

    # made-up rows for the test
    df = spark.createDataFrame([(1, "a\nb"), (2, "c\r\nd"), (3, 'e "f",\n')], "id int, text string")
    write_csv(df, str(tmp_path / "t"))
    assert sorted(rows_of_spark(read_csv(spark, str(tmp_path / "t"), df.schema, line_breaks=True))) == sorted(rows_of_spark(df))
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "t"), df.schema).collect()


def test_quoted_json_and_empty_strings_survive_csv(spark, tmp_path):
    from audiencelab.sources.csv import read_csv, write_csv
    from audiencelab.sources.schemas import PRODUCT_EVENTS

    # made-up rows for the test: JSON with commas, quotes and tabs, an empty string and NULLs
    rows = [
        ("evt_1", "CUST_000001", "login", None, '{"msg": "a, \\"b\\"\\tc", "t": "日本"}'),
        ("evt_2", "", None, None, None),
    ]
    df = spark.createDataFrame(rows, PRODUCT_EVENTS)
    write_csv(df, str(tmp_path / "e"))
    back = read_csv(spark, str(tmp_path / "e"), PRODUCT_EVENTS)
    assert sorted(rows_of_spark(back), key=repr) == sorted(rows_of_spark(df), key=repr)


def test_roots_have_views_of_their_own(spark, sf0001, sf001, tmp_path):
    counts = {}
    for source in (sf001, sf0001):
        wh = Warehouse(spark, str(tmp_path / os.path.basename(source)))
        counts[wh.root] = wh.write(spark.read.parquet(f"{source}/customers.parquet"), "features", "people").count()
        wh.publish_view("shared", "people_view", "features", "people")
    assert len(set(counts.values())) == 2
    for root, rows in counts.items():
        assert spark.table(f"{Warehouse(spark, root).database('shared')}.people_view").count() == rows


def test_merged_and_rejected_rows_are_the_source(spark, odd, tmp_path):
    # Some eligible customers get a second row with another signup date, made up for the test.
    source, root = tmp_path / "source", str(tmp_path / "wh")
    source.mkdir()
    for name in ("product_events", "campaign_interactions", "consent_registry", "consent_purpose_code"):
        (source / f"{name}.parquet").symlink_to(f"{odd}/{name}.parquet")
    customers = spark.read.parquet(f"{odd}/customers.parquet")
    twice = customers.where("customer_id LIKE '%3'").withColumn("signup_date", F.lit("2020-02-02").cast("date"))
    customers.unionByName(twice).write.parquet(str(source / "customers.parquet"))
    for _ in range(2):  # the second run replaces the rejects of the first
        rejects = jobs.mart_merge_rejects(spark, str(source), warehouse_dir=root)
    runs = Counter((r.mart, str(r.run_ts), r.reason) for r in rejects.collect())
    for date in ("2025-05-31", "2025-06-30"):
        ids = Counter(r[0] for r in features.segments_asof(spark, str(source), as_of_date=date).select("customer_id").collect())
        repeated = sum(n for n in ids.values() if n > 1)
        assert runs["fct_customer_segments_date", f"{date} 00:00:00", "duplicate_key"] == repeated > 0


def test_erased_customers_leave_every_table(spark, odd, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.metrics_asof_build(spark, odd, warehouse_dir=wh.root)
    jobs.segments_asof_merge(spark, odd, dates=["2025-06-30"], warehouse_dir=wh.root)
    key = lambda raw: raw and raw.strip(" ").lower().removeprefix("cust_").lstrip("0")
    before = {name: duck(odd).execute(f"SELECT * FROM {name}").fetchall() for name in jobs.PERSONAL_TABLES}
    place = {"product_events": 1, "campaign_interactions": 1}
    limit = dt.date(2025, 4, 1)
    standing = {}
    for row in before["customers"]:
        gone = (row[5] or "").lower() == "churned" and row[6] is not None and row[6] < limit
        standing[key(row[0])] = standing.get(key(row[0]), True) and gone
    asked = [before["customers"][0][0], f" {key(before['customers'][1][0])} ", "CUST_999999999"]
    erased = {person for person, gone in standing.items() if gone} | {key(a) for a in asked}

    report = {r.table_name: tuple(r)[1:] for r in jobs.customer_data_erasure(spark, odd, requested=asked, warehouse_dir=wh.root).collect()}
    for name, rows in before.items():
        people = [key(row[place.get(name, 0)]) for row in rows]
        lost = [p for p in people if p in erased]
        assert report[name] == (len(lost), len(rows) - len(lost), len(set(lost))) and lost
        left = wh.read("raw", name)
        assert Counter(rows_of_spark(left)) == Counter(rows_of_spark(spark.createDataFrame([r for r, p in zip(rows, people) if p not in erased], left.schema)))
    for table in wh.tables("features"):
        assert not any(key(r[0]) in erased for r in wh.read("features", table).select("customer_id").collect())
    again = jobs.customer_data_erasure(spark, odd, requested=asked, warehouse_dir=wh.root).collect()
    assert all(r.erased_rows == 0 and r.kept_rows == report[r.table_name][1] for r in again)
