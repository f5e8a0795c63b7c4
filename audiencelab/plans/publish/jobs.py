"""Jobs that write: raw loads, staging and feature builds, keyed merges of
the marts, shared views, snapshots and audience exports.

Every table goes through ``Warehouse``: each write is a new published
version, so reruns replace tables atomically and readers never see a
half-written table. Jobs take the folder of raw sources and, optionally, a
warehouse root; without one they use a fresh folder below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencelab.functions.time import DEFAULT_AS_OF_DATE, month_ends, ts_lit
from audiencelab.operators import audience as audience_ops
from audiencelab.operators import metrics as m
from audiencelab.operators.erasure import keys_to_erase, mark_erased
from audiencelab.operators.staging import stage_customers
from audiencelab.operators.upsert import merge_keyed
from audiencelab.plans.context import AudienceBuild, as_of_anchor, capture_now
from audiencelab.session import materialize, new_work_dir
from audiencelab.sources.csv import read_csv, write_csv
from audiencelab.sources.schemas import RAW_SCHEMAS
from audiencelab.sources.tables import read_source
from audiencelab.sources.warehouse import Warehouse

AsOf = str | dt.date | dt.datetime

ASOF_MART = "fct_customer_segments_date"
LIVE_MART = "fct_customer_segments"
ASOF_METRICS = "int_customer_metrics_date"
LIVE_METRICS = "int_customer_metrics"
SNAPSHOTS = "fct_customer_segments_snapshots"
# The raw tables with customer data; the one that tells who must be erased comes last.
PERSONAL_TABLES = (
    "product_events",
    "campaign_interactions",
    "consent_registry",
    "consent_revocations",
    "customer_status_history",
    "customers",
)

VIEW_SOURCES = {
    "shared_int_customer_metrics": ("features", LIVE_METRICS),
    "shared_int_customer_metrics_date": ("features", ASOF_METRICS),
    "shared_fct_customer_segments": ("features", LIVE_MART),
    "shared_fct_customer_segments_date": ("features", ASOF_MART),
}


def warehouse_at(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_dir or new_work_dir(spark, "warehouse"))


def _counts(spark: SparkSession, name_col: str, counts: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(name_col), "rows") for n, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- loads and layer builds ---------------------------------------------------


def load_csv_sources(spark: SparkSession, csv_root: str, wh: Warehouse) -> DataFrame:
    """Load ``<csv_root>/<table>/`` for the five sources into the raw layer.

    Schemas are declared, never inferred; a malformed record or a value
    that does not cast fails the load. Returns (table_name, rows).
    """
    loaded = {}
    for name, schema in RAW_SCHEMAS.items():
        loaded[name] = wh.write(read_csv(spark, f"{csv_root}/{name}", schema), "raw", name)
    return _counts(spark, "table_name", loaded)


def build_staging(build: AudienceBuild, wh: Warehouse) -> dict[str, DataFrame]:
    """Write the five staged tables; each rerun publishes a new version."""
    return {name: wh.write(df, "staging", name) for name, df in build.staged().items()}


def staging_build(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the staging layer and report (table_name, rows) of each staged table."""
    wh = warehouse_at(spark, warehouse_dir)
    written = build_staging(AudienceBuild.from_dir(spark, source_dir), wh)
    return _counts(spark, "table_name", written)


def metrics_asof_build(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the as-of metrics table (replacing it) and return its rows."""
    wh = warehouse_at(spark, warehouse_dir)
    metrics = AudienceBuild.from_dir(spark, source_dir).metrics(as_of_anchor(as_of_date), m.ASOF)
    return wh.write(metrics, "features", ASOF_METRICS)


def metrics_live_build(
    spark: SparkSession, source_dir: str, now: AsOf | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the live metrics table at a clock reading taken once, and return its rows."""
    wh = warehouse_at(spark, warehouse_dir)
    metrics = AudienceBuild.from_dir(spark, source_dir).metrics(capture_now(spark, now), m.LIVE)
    return wh.write(metrics, "features", LIVE_METRICS)


# --- keyed marts -------------------------------------------------------------------


def store_rejects(wh: Warehouse, table: str, rejected: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Keep the rows that a merge left out in ``features.<table>_rejects``, with the run and the reason.

    Rejects of other runs stay; those of the same run are replaced.
    """
    name = f"{table}_rejects"
    rows = rejected.withColumn("run_ts", ts_lit(run_ts))
    if wh.exists("features", name):
        rows = rows.unionByName(wh.read("features", name).where(F.col("run_ts") != ts_lit(run_ts)), allowMissingColumns=True)
    return wh.write(rows, "features", name)


def merge_into(
    wh: Warehouse, table: str, source: DataFrame, run_ts: dt.datetime, delete_missing: bool = False
) -> DataFrame:
    """Upsert ``source`` into ``features.<table>`` keyed by customer and publish the result."""
    target = wh.read("features", table) if wh.exists("features", table) else None
    source = materialize(source)
    merged, rejected = merge_keyed(target, source, ["customer_id"], delete_missing=delete_missing)
    store_rejects(wh, table, rejected, run_ts)
    return wh.write(merged, "features", table)


def _merge_runs(build: AudienceBuild, wh: Warehouse, anchors: list[dt.datetime], mode, table: str, delete_missing=False):
    out = None
    for anchor in anchors:
        out = merge_into(wh, table, build.segments(anchor, mode), anchor, delete_missing)
    return out


def segments_asof_merge(
    spark: SparkSession,
    source_dir: str,
    dates: Sequence[AsOf] = ("2025-05-31", DEFAULT_AS_OF_DATE),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the as-of mart at each date in order and merge it into the published mart."""
    wh = warehouse_at(spark, warehouse_dir)
    build = AudienceBuild.from_dir(spark, source_dir)
    return _merge_runs(build, wh, [as_of_anchor(d) for d in dates], m.ASOF, ASOF_MART)


def segments_live_merge(
    spark: SparkSession,
    source_dir: str,
    nows: Sequence[AsOf] | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the live mart at each clock reading (default: one, now) and merge it in."""
    wh = warehouse_at(spark, warehouse_dir)
    build = AudienceBuild.from_dir(spark, source_dir)
    clocks = [capture_now(spark, n) for n in nows] if nows else [capture_now(spark)]
    return _merge_runs(build, wh, clocks, m.LIVE, LIVE_MART)


def upsert_delete_missing(
    spark: SparkSession,
    source_dir: str,
    dates: Sequence[AsOf] = ("2025-05-31", DEFAULT_AS_OF_DATE),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge the as-of mart per date, deleting customers absent from each run."""
    wh = warehouse_at(spark, warehouse_dir)
    build = AudienceBuild.from_dir(spark, source_dir)
    return _merge_runs(build, wh, [as_of_anchor(d) for d in dates], m.ASOF, ASOF_MART, delete_missing=True)


def mart_merge_rejects(
    spark: SparkSession,
    source_dir: str,
    dates: Sequence[AsOf] = ("2025-05-31", DEFAULT_AS_OF_DATE),
    nows: Sequence[AsOf] = ("2025-06-16 12:00:00", "2025-06-30 12:00:00"),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rows that the merges of both marts kept out, with the mart, the run and the reason."""
    wh = warehouse_at(spark, warehouse_dir)
    segments_asof_merge(spark, source_dir, dates, wh.root)
    segments_live_merge(spark, source_dir, nows, wh.root)
    columns = ["customer_id", "email", "subscription_plan", "subscription_status", "signup_date", "status_change_date"]
    parts = [
        wh.read("features", f"{mart}_rejects").select(F.lit(mart).alias("mart"), "run_ts", "reason", *columns)
        for mart in (ASOF_MART, LIVE_MART)
    ]
    return parts[0].unionByName(parts[1])


def sink_merge_upsert(
    spark: SparkSession, target: DataFrame | None, source: DataFrame, keys: Sequence[str], table: str, wh: Warehouse
) -> DataFrame:
    """Generic keyed upsert into ``features.<table>``: creates it when absent."""
    if target is not None and not wh.exists("features", table):
        wh.write(target, "features", table)
    current = wh.read("features", table) if wh.exists("features", table) else None
    # Stored once, so that merged and rejected rows come from the same data.
    merged, rejected = merge_keyed(current, materialize(source), keys)
    store_rejects(wh, table, rejected, capture_now(spark))
    return wh.write(merged, "features", table)


# --- erasure -----------------------------------------------------------------------


def customer_data_erasure(
    spark: SparkSession,
    source_dir: str,
    as_of_date: AsOf = DEFAULT_AS_OF_DATE,
    requested: Sequence[str] = (),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Take all rows of erased customers out of the raw tables and whatever was built from them; report counts per raw table.

    Raw tables are read from the warehouse if it has them, else from
    ``source_dir``, and written there without the erased rows. ``customers``, which
    tells who must go, is written last, so a stopped run can be repeated. Stored
    staging and feature tables are written anew only if they hold such rows.
    Earlier versions of the tables stay until the storage's retention removes them.
    """
    wh = warehouse_at(spark, warehouse_dir)
    read = lambda name: wh.read("raw", name) if wh.exists("raw", name) else read_source(spark, source_dir, name)
    tables = {name: read(name) for name in PERSONAL_TABLES}
    keys = materialize(keys_to_erase(stage_customers(tables["customers"]), requested, as_of_anchor(as_of_date).date()))
    for layer in ("staging", "features"):
        for name in wh.tables(layer):
            rows = wh.read(layer, name)
            if "customer_id" in rows.columns:
                marked = mark_erased(rows, keys)
                if not marked.where("_erased").isEmpty():
                    wh.write(marked.where(~F.col("_erased")).select(rows.columns), layer, name)
    reports = []
    for name, rows in tables.items():
        marked = mark_erased(rows, keys)
        counts = marked.agg(
            F.count_if("_erased").alias("erased_rows"),
            F.count_if(~F.col("_erased")).alias("kept_rows"),
            F.count_distinct(F.when(F.col("_erased"), F.col("_person"))).alias("erased_customers"),
        )
        reports.append(counts.select(F.lit(name).alias("table_name"), "*"))
        wh.write(marked.where(~F.col("_erased")).select(rows.columns), "raw", name)
    return reduce(DataFrame.unionByName, reports)


# --- views and snapshots ---------------------------------------------------------


def publish_shared_views(wh: Warehouse) -> DataFrame:
    """Create or replace the four shared views; returns (view_name, rows)."""
    views = {}
    for view, (layer, table) in VIEW_SOURCES.items():
        wh.register(layer, table)
        views[view] = wh.publish_view("shared", view, layer, table)
    return _counts(wh.spark, "view_name", views)


def shared_views_publish(
    spark: SparkSession,
    source_dir: str,
    as_of_date: AsOf = DEFAULT_AS_OF_DATE,
    now: AsOf | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build both metrics tables and both marts, then publish the shared views over them."""
    wh = warehouse_at(spark, warehouse_dir)
    build = AudienceBuild.from_dir(spark, source_dir)
    anchor, clock = as_of_anchor(as_of_date), capture_now(spark, now)
    live = wh.write(build.metrics(clock, m.LIVE), "features", LIVE_METRICS)
    asof = wh.write(build.metrics(anchor, m.ASOF), "features", ASOF_METRICS)
    merge_into(wh, LIVE_MART, build.segments_from(live, clock, m.LIVE), clock)
    merge_into(wh, ASOF_MART, build.segments_from(asof, anchor, m.ASOF), anchor)
    return publish_shared_views(wh)


def segment_backfill(
    spark: SparkSession,
    source_dir: str,
    dates: Sequence[AsOf] | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """As-of marts at every month end of the history, one snapshot per date.

    All dates come from one scan of each log. Each snapshot is a table of its
    own, so rerunning a date writes no other. Returns the snapshots of ``dates``.
    """
    wh = warehouse_at(spark, warehouse_dir)
    if dates is None:
        dates = [d.isoformat() for d in month_ends("2025-01-31", DEFAULT_AS_OF_DATE)]
    anchors = [as_of_anchor(d) for d in dates]
    marts = AudienceBuild.from_dir(spark, source_dir).segments_at(anchors)
    folder = f"{new_work_dir(spark, 'snapshots')}/marts"
    marts.withColumn("day", F.to_date("as_of_timestamp")).write.partitionBy("day").parquet(folder)
    stored = spark.read.schema(T.StructType([*marts.schema, T.StructField("day", T.DateType())])).parquet(folder)
    written = [wh.write(stored.where(F.col("day") == a.date()).drop("day"), "features", snapshot_table(a)) for a in anchors]
    return reduce(DataFrame.unionByName, written)


def snapshot_table(date: AsOf) -> str:
    """The table in the feature layer that holds the mart of a date."""
    return f"{SNAPSHOTS}_{as_of_anchor(date):%Y%m%d}"


# --- exports ------------------------------------------------------------------------


def export_audience(rows: DataFrame, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Write an audience as headered UTF-8 CSV at ``path`` (replacing it) and read it back.

    All columns are exported unless ``columns`` names the ones to keep (for
    instance to leave contact details out of a download).
    """
    if columns is not None:
        rows = rows.select(*columns)
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema, line_breaks=True)


def sink_audience_csv(
    spark: SparkSession,
    source_dir: str,
    as_of_date: AsOf = DEFAULT_AS_OF_DATE,
    segment: str | None = "is_at_risk_dormant",
    export_path: str | None = None,
) -> DataFrame:
    """Export the at-risk audience (all columns) as CSV and return it as read back."""
    rows = audience_ops.audience(AudienceBuild.from_dir(spark, source_dir).segments(as_of_anchor(as_of_date)), segment=segment)
    return export_audience(rows, export_path or new_work_dir(spark, "audience-export") + "/audience.csv")


# Labels the audience explorer shows for where its segment rows came from:
# the exported as-of mart, or the preview it computes itself.
SOURCE_EXPORT = "dbt export"
SOURCE_PREVIEW = "local seed preview"


def load_segments(
    spark: SparkSession, export_path: str | None, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> tuple[DataFrame, DataFrame]:
    """Rows of the exported as-of mart if it exists, else the explorer preview.

    Returns the rows and a one-row frame (source_label, data_through, rows).
    """
    build = AudienceBuild.from_dir(spark, source_dir)
    exists = export_path is not None and Warehouse(spark, export_path).path_exists(export_path)
    if exists:
        schema = build.segments(as_of_anchor(as_of_date)).schema
        rows = read_csv(spark, export_path, schema, line_breaks=True)
        label = SOURCE_EXPORT
        through = F.max("as_of_timestamp")
    else:
        anchor = as_of_anchor(as_of_date)
        rows = build.segments(anchor, m.PREVIEW)
        label = SOURCE_PREVIEW
        through = F.max(ts_lit(anchor))
    summary = rows.agg(
        F.lit(label).alias("source_label"),
        through.alias("data_through"),
        F.count(F.lit(1)).alias("rows"),
    )
    return rows, summary


def scan_segment_export(
    spark: SparkSession, source_dir: str, export_path: str | None = None, as_of_date: AsOf = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Report where the explorer's segments come from, their data date and row count."""
    _, summary = load_segments(spark, export_path, source_dir, as_of_date)
    return summary


def audience_export_job(
    spark: SparkSession,
    source_dir: str,
    export_path: str | None = None,
    download_path: str | None = None,
    as_of_date: AsOf = DEFAULT_AS_OF_DATE,
    plans: Sequence[str] | None = None,
    statuses: Sequence[str] | None = ("active",),
    min_open_rate: float = 0.2,
    segment: str | None = None,
) -> DataFrame:
    """Explorer flow: load segments, keep eligible rows, filter, write the download."""
    rows, _ = load_segments(spark, export_path, source_dir, as_of_date)
    chosen = audience_ops.audience(rows, plans, statuses, min_open_rate, segment)
    return export_audience(chosen, download_path or new_work_dir(spark, "audience-download") + "/audience.csv")
