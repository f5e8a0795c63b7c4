"""The full build: stage, check, build features, check again, publish views.

Nodes run in dependency order. A model runs after its parent models and
the checks attached to them; a failing check, or a skipped parent, skips
everything downstream. Models read the stored tables of their parents; only
staging reads the sources.

A run keeps its clock and the outcome of each finished node in small markers
below the warehouse root. Calling the build again after a stop goes on with
that run, at its clock, and ends in the same state as an uninterrupted run.
After a run has ended, whatever its outcome, the next call starts a new one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from audiencelab.functions.time import DEFAULT_AS_OF_DATE, parse_anchor
from audiencelab.operators import metrics as m
from audiencelab.plans.context import AudienceBuild, as_of_anchor, capture_now
from audiencelab.plans.publish import jobs as publish
from audiencelab.plans.quality.jobs import check_frame, suite_checks
from audiencelab.sources.warehouse import Warehouse

AsOf = str | dt.date | dt.datetime

STAGING = [
    "stg_customers",
    "stg_product_events",
    "stg_campaign_interactions",
    "stg_consent_registry",
    "stg_consent_purpose_code",
]
ALL_STAGING = STAGING
MODEL_PARENTS = {
    **{name: [] for name in STAGING},
    "int_customer_metrics": ["stg_customers", "stg_product_events", "stg_campaign_interactions"],
    "int_customer_metrics_date": ["stg_customers", "stg_product_events", "stg_campaign_interactions"],
    "fct_customer_segments": ["int_customer_metrics", *ALL_STAGING],
    "fct_customer_segments_date": ["int_customer_metrics_date", *ALL_STAGING],
    **{view: [table] for view, (_, table) in publish.VIEW_SOURCES.items()},
}
LAYER_OF = {
    **{name: "staging" for name in STAGING},
    "int_customer_metrics": "features",
    "int_customer_metrics_date": "features",
    "fct_customer_segments": "features",
    "fct_customer_segments_date": "features",
    **{view: "shared" for view in publish.VIEW_SOURCES},
}


def _check_name(check: str, table: str, column: str | None) -> str:
    return check if column is None else f"{check}.{table}.{column}"


def _attached(check: str, tables: list[str]) -> list[str]:
    """Models a check is attached to: rule checks to the tables they test;
    column checks to the tested (child) table."""
    if check == "dq_metric_ranges":
        return ["int_customer_metrics", "int_customer_metrics_date"]
    if check in ("dq_segment_rules", "dq_exclusive_segments"):
        return ["fct_customer_segments"]
    return [tables[0]]


def plan_nodes() -> list[tuple[str, str, list[str]]]:
    """(node, kind, upstream nodes) in a dependency order."""
    checks = [(c, t, col, tables) for c, t, col, tables, _ in suite_checks()]
    check_nodes = {}
    for c, t, col, tables in checks:
        check_nodes[_check_name(c, t, col)] = (_attached(c, tables), tables)
    checks_of = {model: [] for model in MODEL_PARENTS}
    for name, (attached, _) in check_nodes.items():
        for model in attached:
            checks_of[model].append(name)
    ordered = []
    done = set()
    pending = list(MODEL_PARENTS)
    while pending:
        progressed = False
        for model in list(pending):
            parents = MODEL_PARENTS[model]
            if all(p in done for p in parents):
                upstream = list(parents) + [c for p in parents for c in checks_of[p]]
                ordered.append((model, "model", upstream))
                done.add(model)
                pending.remove(model)
                progressed = True
                for name, (attached, reads) in check_nodes.items():
                    if name not in done and all(a in done for a in attached) and all(r in done for r in reads):
                        ordered.append((name, "check", sorted(set(attached) | set(reads))))
                        done.add(name)
        if not progressed:
            raise RuntimeError(f"cycle among {pending}")
    return ordered


def _current_run(wh: Warehouse, params: dict, now: AsOf | None) -> tuple[str, dt.datetime]:
    """Folder and clock of the run that was stopped, or of a new one."""
    key = hashlib.sha1(json.dumps(params, sort_keys=True).encode()).hexdigest()[:16]
    number = 0
    while wh.path_exists(f"{wh.root}/_build/{key}/{number}/ended"):
        number += 1
    folder = f"{wh.root}/_build/{key}/{number}"
    clock = wh.read_marker(f"{folder}/clock")
    if clock is None:
        clock = str(capture_now(wh.spark, now))
        wh.write_marker(f"{folder}/clock", clock)
    return folder, parse_anchor(clock)


def full_build(
    spark: SparkSession,
    source_dir: str,
    as_of_date: AsOf = DEFAULT_AS_OF_DATE,
    now: AsOf | None = None,
    warehouse_dir: str | None = None,
    warn_only: Sequence[str] = (),
) -> DataFrame:
    """Run every model and check in order; one row per node with its outcome.

    A failing check skips everything downstream, except checks named in
    ``warn_only`` (node names such as ``dq_metric_ranges``), which are
    reported with status ``warn`` and do not block.
    """
    wh = publish.warehouse_at(spark, warehouse_dir)
    anchor = as_of_anchor(as_of_date)
    given = None if now is None else str(parse_anchor(now))
    params = {"source": source_dir, "as_of": str(anchor), "now": given, "warn_only": sorted(warn_only)}
    state_dir, clock = _current_run(wh, params, now)
    wh.attach()
    check_fns = {_check_name(c, t, col): (c, t, col, fn) for c, t, col, _, fn in suite_checks()}
    outcomes: dict[str, tuple[str, str, int | None]] = {}

    def tables() -> dict[str, DataFrame]:
        out = {}
        for name, layer in LAYER_OF.items():
            if layer != "shared" and wh.exists(layer, name):
                out[name] = wh.read(layer, name)
        return out

    def staged() -> AudienceBuild:
        return AudienceBuild.from_staged(spark, {name: wh.read("staging", name) for name in STAGING})

    def run_model(name: str) -> int:
        if name in STAGING:
            df = wh.write(AudienceBuild.from_dir(spark, source_dir).staged()[name], "staging", name)
        elif name == publish.LIVE_METRICS:
            df = wh.write(staged().metrics(clock, m.LIVE), "features", name)
        elif name == publish.ASOF_METRICS:
            df = wh.write(staged().metrics(anchor, m.ASOF), "features", name)
        elif name == publish.LIVE_MART:
            metrics = wh.read("features", publish.LIVE_METRICS)
            df = publish.merge_into(wh, name, staged().segments_from(metrics, clock, m.LIVE), clock)
        elif name == publish.ASOF_MART:
            metrics = wh.read("features", publish.ASOF_METRICS)
            df = publish.merge_into(wh, name, staged().segments_from(metrics, anchor, m.ASOF), anchor)
        else:
            layer, table = publish.VIEW_SOURCES[name]
            wh.register(layer, table)
            df = wh.publish_view("shared", name, layer, table)
        return df.count()

    def run_check(name: str) -> int:
        check, table, column, fn = check_fns[name]
        return check_frame(check, table, column, fn(tables(), clock)).collect()[0]["failures"]

    for node, kind, upstream in plan_nodes():
        marker = f"{state_dir}/{node}.json"
        saved = wh.read_marker(marker)
        if saved is not None:
            record = json.loads(saved)
            outcomes[node] = (kind, record["status"], record["rows"])
            continue
        blocked = any(outcomes.get(u, (None, "skipped", None))[1] in ("skipped", "fail") for u in upstream)
        if blocked:
            status, rows = "skipped", None
        elif kind == "model":
            status, rows = "success", run_model(node)
        else:
            rows = run_check(node)
            status = "pass" if rows == 0 else ("warn" if node in warn_only else "fail")
        outcomes[node] = (kind, status, rows)
        wh.write_marker(marker, json.dumps({"status": status, "rows": rows}))
    wh.write_marker(f"{state_dir}/ended", "")
    data = [(node, kind, status, rows) for node, (kind, status, rows) in outcomes.items()]
    return spark.createDataFrame(data, "node string, kind string, status string, rows bigint")
