"""Physical plan shape of the main jobs, as they would run on large inputs.

Broadcast joins and adaptive re-planning are switched off here so the plan
shows the shuffles a cluster-sized run would perform.
"""

import re

import pytest

from audiencelab.plans.features import jobs as features
from audiencelab.plans.quality import jobs as quality


@pytest.fixture()
def large_input_planning(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.maxMetadataStringLength")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_lines(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


def test_mart_shuffles_each_input_once(spark, sf001, large_input_planning):
    plan = _plan(features.segments_asof(spark, sf001))
    exchanges = re.findall(r"Exchange (hashpartitioning|SinglePartition|rangepartitioning)", plan)
    # customers by id, events and interactions after partial aggregation, grants and purposes by code,
    # distinct consenting ids
    assert len(exchanges) == 6
    assert "BroadcastExchange" not in plan
    assert plan.count("SortMergeJoin") == 4


def test_scans_prune_columns_and_push_window_bounds(spark, sf001, large_input_planning):
    plan = _plan(features.segments_asof(spark, sf001))
    (events,) = _scan_lines(plan, "product_events")
    assert "ReadSchema: struct<customer_id:string,event_type:string,event_ts:timestamp_ntz>" in events
    (interactions,) = _scan_lines(plan, "campaign_interactions")
    assert "GreaterThanOrEqual(interaction_ts,2025-05-01T00:00)" in interactions
    assert "LessThanOrEqual(interaction_ts,2025-06-30T00:00)" in interactions
    (consent,) = _scan_lines(plan, "consent_registry")
    assert "ReadSchema: struct<customer_id:string,purpose_code:string>" in consent


def test_event_metrics_aggregate_partially_before_the_shuffle(spark, sf001, large_input_planning):
    plan = _plan(features.customer_metrics_asof(spark, sf001))
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "product_events.parquet" in line)
    partial = next(line for line in reversed(lines[:scan]) if "HashAggregate" in line)
    assert "partial_count" in partial and "partial_bit_or" in partial
    shuffle = next(line for line in reversed(lines[:scan]) if "Exchange" in line)
    assert lines.index(shuffle) < lines.index(partial)


def test_relationship_children_are_counted_before_the_anti_join(spark, sf001, large_input_planning):
    plan = _plan(quality.dq_relationships(spark, sf001))
    for block in plan.split("SortMergeJoin")[1:]:
        assert "LeftAnti" in block.splitlines()[0]
    assert plan.count("LeftAnti") == 4
    assert "partial_count" in plan
