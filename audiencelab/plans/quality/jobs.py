"""Quality jobs over the staged tables, the metrics tables and the marts.

Column checks (unique, not_null, accepted_values, relationships) mirror
the declarations of the staged tables and marts; three rule checks guard
the metrics ranges and the segment logic; freshness grades how recent each
timestamped source is. ``dq_suite`` runs all forty checks in one plan so
identical sub-plans (a mart used by several checks) are computed once and
their shuffles reused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencelab.functions.ids import padded_id, prefixed_id
from audiencelab.functions.time import DEFAULT_AS_OF_DATE
from audiencelab.operators import metrics as m
from audiencelab.operators import quality as q
from audiencelab.operators import segments as segment_ops
from audiencelab.plans.context import AudienceBuild, as_of_anchor, capture_now
from audiencelab.session import materialize, new_work_dir
from audiencelab.sources.schemas import LOADED_AT, RAW_SCHEMAS, STAGED_PURPOSES
from audiencelab.sources.warehouse import Warehouse

AsOf = str | dt.date | dt.datetime

# Staged key columns checked for uniqueness (and presence).
STAGED_KEYS = [
    ("stg_customers", "customer_id"),
    ("stg_product_events", "event_id"),
    ("stg_campaign_interactions", "interaction_id"),
    ("stg_consent_purpose_code", "purpose_code"),
]

# Required staged columns.
STAGED_REQUIRED = {
    "stg_customers": ["customer_id"],
    "stg_product_events": ["event_id", "customer_id"],
    "stg_campaign_interactions": ["interaction_id", "customer_id"],
    "stg_consent_registry": ["customer_id", "purpose_code"],
    "stg_consent_purpose_code": ["purpose_code"],
}

# Declared relationships: name -> (child table, child column, parent table, parent column).
RELATIONSHIPS = {
    "events_customer": ("stg_product_events", "customer_id", "stg_customers", "customer_id"),
    "interactions_customer": ("stg_campaign_interactions", "customer_id", "stg_customers", "customer_id"),
    "consent_customer": ("stg_consent_registry", "customer_id", "stg_customers", "customer_id"),
    "consent_purpose": ("stg_consent_registry", "purpose_code", "stg_consent_purpose_code", "purpose_code"),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged key values held by more than one row: (table_name, value, n)."""
    staged = AudienceBuild.from_dir(spark, source_dir).staged()
    return _union(
        [
            q.duplicate_values(staged[t], c).select(F.lit(t).alias("table_name"), "value", "n")
            for t, c in STAGED_KEYS
        ]
    )


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the required staged columns: (table_name, column_name, failures)."""
    staged = AudienceBuild.from_dir(spark, source_dir).staged()
    return _union(
        [
            q.null_counts(staged[t], cols).select(F.lit(t).alias("table_name"), "column_name", "failures")
            for t, cols in STAGED_REQUIRED.items()
        ]
    )


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the declared lists: (table_name, column_name, value, n)."""
    staged = AudienceBuild.from_dir(spark, source_dir).staged()
    return _union(
        [
            q.unexpected_values(staged[t], c, values).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "n"
            )
            for (t, c), values in q.ACCEPTED_VALUES.items()
        ]
    )


def _relationship_frames(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    out = {}
    for name, (child, col, parent, key) in RELATIONSHIPS.items():
        out[name] = q.orphans(staged[child], col, staged[parent], key)
    return out


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values with no parent: (relationship, value, n)."""
    staged = AudienceBuild.from_dir(spark, source_dir).staged()
    frames = _relationship_frames(staged)
    return _union([df.select(F.lit(name).alias("relationship"), "value", "n") for name, df in frames.items()])


def dq_metric_ranges(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE, now: AsOf | None = None
) -> DataFrame:
    """Metrics rows of either table outside their valid ranges: (model_name, customer_id)."""
    build = AudienceBuild.from_dir(spark, source_dir)
    specs = [(capture_now(spark, now), m.LIVE), (as_of_anchor(as_of_date), m.ASOF)]
    rows, (live, asof) = m.customer_metrics_wide(build.customers, build.events, build.interactions, specs)
    bad = F.array(
        F.when(q.out_of_range(live), "int_customer_metrics"), F.when(q.out_of_range(asof), "int_customer_metrics_date")
    )
    return rows.select(F.explode(F.array_compact(bad)).alias("model_name"), "customer_id")


def dq_segment_rules(spark: SparkSession, source_dir: str, now: AsOf | None = None) -> DataFrame:
    """Live mart rows flagged in a segment whose rule is false: (customer_id, segment_name)."""
    anchor = capture_now(spark, now)
    mart = AudienceBuild.from_dir(spark, source_dir).segments(anchor, m.LIVE)
    return q.segment_rule_violations(mart, anchor)


def dq_exclusive_segments(spark: SparkSession, source_dir: str, now: AsOf | None = None) -> DataFrame:
    """Churned customers flagged high-value engaged in the live mart."""
    mart = AudienceBuild.from_dir(spark, source_dir).segments(capture_now(spark, now), m.LIVE)
    return q.exclusive_violations(mart)


def dq_source_freshness(spark: SparkSession, source_dir: str, now: AsOf | None = None) -> DataFrame:
    """Age of the newest row of each timestamped source, graded pass / warn / error."""
    raw = AudienceBuild.from_dir(spark, source_dir).raw.as_dict()
    sources = {name: (raw[name], column) for name, column in LOADED_AT.items()}
    return q.freshness(sources, capture_now(spark, now))


def source_health_daily(
    spark: SparkSession,
    source_dir: str,
    first_date: AsOf = "2025-02-01",
    last_date: AsOf = "2025-07-14",
    limits: dict[str, tuple[float, float]] | None = None,
    shares: dict[str, float] | None = None,
) -> DataFrame:
    """Each source's volume and age on every date, against its own limits (hours to warn and to fail) and usual volume."""
    raw = AudienceBuild.from_dir(spark, source_dir).raw.as_dict()
    sources = {name: (raw[name], column) for name, column in LOADED_AT.items()}
    first, last = as_of_anchor(first_date).date(), as_of_anchor(last_date).date()
    hours = dict.fromkeys(sources, (24, 48)) | (limits or {})
    return q.source_health(sources, first, last, hours, dict.fromkeys(sources, 0.5) | (shares or {}))


def suite_checks() -> list[tuple[str, str, str | None, list[str], object]]:
    """The forty declared checks as (check, table_name, column_name, tables, failures).

    ``tables`` names the tables a check reads; ``failures(tables, now)``
    builds a one-row frame with column ``f``, the failure count.
    """
    specs = []

    def count_rows(frame: DataFrame) -> DataFrame:
        return frame.agg(F.count(F.lit(1)).alias("f"))

    keys = [
        ("stg_customers", "customer_id"),
        ("int_customer_metrics", "customer_id"),
        ("int_customer_metrics_date", "customer_id"),
        ("fct_customer_segments", "customer_id"),
        ("fct_customer_segments_date", "customer_id"),
        ("stg_product_events", "event_id"),
        ("stg_campaign_interactions", "interaction_id"),
        ("stg_consent_purpose_code", "purpose_code"),
    ]
    for table, column in keys:
        specs.append(("unique", table, column, [table],
                      lambda t, now, table=table, column=column: count_rows(q.duplicate_values(t[table], column))))
    not_null = keys + [
        ("stg_product_events", "customer_id"),
        ("stg_campaign_interactions", "customer_id"),
        ("stg_consent_registry", "customer_id"),
        ("stg_consent_registry", "purpose_code"),
        ("int_customer_metrics_date", "as_of_timestamp"),
        ("fct_customer_segments_date", "as_of_timestamp"),
        ("fct_customer_segments", "email"),
        ("fct_customer_segments", "is_eligible"),
        ("fct_customer_segments_date", "is_eligible"),
    ]
    for table, column in not_null:
        specs.append(("not_null", table, column, [table],
                      lambda t, now, table=table, column=column: t[table].agg(
                          F.count_if(F.col(column).isNull()).alias("f"))))
    accepted = dict(q.ACCEPTED_VALUES)
    for mart in ("fct_customer_segments", "fct_customer_segments_date"):
        accepted[(mart, "subscription_plan")] = q.PLAN_VALUES
        accepted[(mart, "subscription_status")] = q.STATUS_VALUES
    for (table, column), values in accepted.items():
        specs.append(("accepted_values", table, column, [table],
                      lambda t, now, table=table, column=column, values=values: count_rows(
                          q.unexpected_values(t[table], column, values))))
    for name, (child, col, parent, key) in RELATIONSHIPS.items():
        specs.append(("relationships", child, col, [child, parent],
                      lambda t, now, child=child, col=col, parent=parent, key=key: q.orphans(
                          t[child], col, t[parent], key).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("f"))))
    specs.append(("dq_metric_ranges", "int_customer_metrics", None, ["int_customer_metrics", "int_customer_metrics_date"],
                  lambda t, now: count_rows(q.metric_range_violations(
                      t["int_customer_metrics"], t["int_customer_metrics_date"]))))
    specs.append(("dq_segment_rules", "fct_customer_segments", None, ["fct_customer_segments"],
                  lambda t, now: count_rows(q.segment_rule_violations(t["fct_customer_segments"], now))))
    specs.append(("dq_exclusive_segments", "fct_customer_segments", None, ["fct_customer_segments"],
                  lambda t, now: count_rows(q.exclusive_violations(t["fct_customer_segments"]))))
    return specs


def _sql_text(value: str | None) -> str:
    return "CAST(NULL AS STRING)" if value is None else "'" + value.replace("'", "''") + "'"


def check_frame(check: str, table: str, column: str | None, failures: DataFrame) -> DataFrame:
    """(check, table_name, column_name, failures) from a one-row frame with column ``f``."""
    return failures.selectExpr(
        f"{_sql_text(check)} AS check",
        f"{_sql_text(table)} AS table_name",
        f"{_sql_text(column)} AS column_name",
        "CAST(f AS BIGINT) AS failures",
    )


def _suite_rows(
    staged: dict[str, DataFrame],
    features: dict[str, DataFrame],
    anchor_now: dt.datetime,
) -> list[DataFrame]:
    """One single-row frame (check, table_name, column_name, failures) per check."""
    tables = {**staged, **features}
    return [check_frame(c, t, col, fn(tables, anchor_now)) for c, t, col, _, fn in suite_checks()]


def feature_tables(build: AudienceBuild, anchor: dt.datetime, now: dt.datetime) -> dict[str, DataFrame]:
    """The four feature tables under their published names, each its own plan."""
    return {
        "int_customer_metrics": build.metrics(now, m.LIVE),
        "int_customer_metrics_date": build.metrics(anchor, m.ASOF),
        "fct_customer_segments": build.segments(now, m.LIVE),
        "fct_customer_segments_date": build.segments(anchor, m.ASOF),
    }


def materialized_feature_tables(build: AudienceBuild, anchor: dt.datetime, now: dt.datetime) -> dict[str, DataFrame]:
    """The four feature tables from one stored intermediate.

    Live and as-of metrics come out of one aggregation per log, attached to
    the distinct customer rows with the consent marker; that wide frame is
    computed once into the checkpoint folder. Metrics tables (one row per
    id; all rows of an id carry the same metrics) and marts are then cheap
    projections of the stored rows.
    """
    rows = segment_ops.distinct_profile_rows(build.customers)
    specs = [(anchor, m.ASOF), (now, m.LIVE)]
    joined, values = m.customer_metrics_wide(None, build.events, build.interactions, specs, base=rows)
    tags = ("asof", "live")
    wide = joined.select(
        *segment_ops.PROFILE_COLUMNS,
        *[v.alias(f"{k}__{tag}") for tag, named in zip(tags, values) for k, v in named.items()],
    )
    wide = materialize(segment_ops.attach_consent(wide, build.consenting("any")))
    out = {}
    for tag, mode, anchor_ts, metrics_name, mart_name, named in zip(
        tags, (m.ASOF, m.LIVE), (anchor, now), ("int_customer_metrics_date", "int_customer_metrics"),
        ("fct_customer_segments_date", "fct_customer_segments"), values,
    ):
        profile = wide.select(
            *segment_ops.PROFILE_COLUMNS, *[F.col(f"{k}__{tag}").alias(k) for k in named], "has_consent"
        )
        out[metrics_name] = profile.select("customer_id", *named).dropDuplicates(["customer_id"])
        out[mart_name] = segment_ops.segment_mart(profile, anchor_ts, mode)
    return out


def _table_checks(table: str, frame: DataFrame, key: str | None, required: list[str], accepted: dict) -> list[DataFrame]:
    """Frames of (check, table_name, column_name, failures) for one table's column checks.

    NULL counts and distinct unexpected values come from one aggregation;
    the uniqueness check is one grouping by the key. Expressions are passed
    as SQL text, one call each, since a table can carry many checks.
    """
    parts = []
    aggs, rows = [], []
    for i, column in enumerate(required):
        aggs.append(f"count_if(`{column}` IS NULL) AS nn{i}")
        rows.append(("not_null", column, f"nn{i}"))
    for i, (column, values) in enumerate(accepted.items()):
        listed = ", ".join(_sql_text(v) for v in values)
        aggs.append(f"count(DISTINCT CASE WHEN `{column}` NOT IN ({listed}) THEN `{column}` END) AS av{i}")
        rows.append(("accepted_values", column, f"av{i}"))
    if aggs:
        structs = ", ".join(
            f"struct({_sql_text(check)} AS check, {_sql_text(table)} AS table_name, "
            f"{_sql_text(column)} AS column_name, CAST({alias} AS BIGINT) AS failures)"
            for check, column, alias in rows
        )
        parts.append(frame.agg(*[F.expr(a) for a in aggs]).selectExpr(f"inline(array({structs}))"))
    if key is not None:
        dups = q.duplicate_values(frame, key).agg(F.count(F.lit(1)).alias("f"))
        parts.append(check_frame("unique", table, key, dups))
    return parts


def run_suite(staged: dict[str, DataFrame], features: dict[str, DataFrame], now: dt.datetime) -> DataFrame:
    """All forty checks as (check, table_name, column_name, failures, status).

    Column checks run as at most two aggregations per table; relationships
    and the three rule checks follow. The result equals evaluating every
    check of ``suite_checks`` on its own.
    """
    tables = {**staged, **features}
    unique_keys, required, accepted = {}, {}, {}
    rule_specs = []
    for check, table, column, reads, fn in suite_checks():
        if check == "unique":
            unique_keys[table] = column
        elif check == "not_null":
            required.setdefault(table, []).append(column)
        elif check == "accepted_values":
            accepted.setdefault(table, {})[column] = None
        else:
            rule_specs.append((check, table, column, fn))
    value_lists = dict(q.ACCEPTED_VALUES)
    for mart in ("fct_customer_segments", "fct_customer_segments_date"):
        value_lists[(mart, "subscription_plan")] = q.PLAN_VALUES
        value_lists[(mart, "subscription_status")] = q.STATUS_VALUES
    parts = []
    for table in dict.fromkeys([*unique_keys, *required, *accepted]):
        lists = {c: value_lists[(table, c)] for c in accepted.get(table, {})}
        parts += _table_checks(table, tables[table], unique_keys.get(table), required.get(table, []), lists)
    parts += [check_frame(c, t, col, fn(tables, now)) for c, t, col, fn in rule_specs]
    out = _union(parts)
    return out.withColumn("status", F.when(F.col("failures") > 0, "fail").otherwise("pass"))


def dq_suite(
    spark: SparkSession, source_dir: str, as_of_date: AsOf = DEFAULT_AS_OF_DATE, now: AsOf | None = None
) -> DataFrame:
    """Every declared column check and the three rule checks, one row per check.

    The feature tables are built once, from one stored intermediate; all
    checks then read it.
    """
    build = AudienceBuild.from_dir(spark, source_dir)
    clock = capture_now(spark, now)
    features = materialized_feature_tables(build, as_of_anchor(as_of_date), clock)
    return run_suite(build.staged(), features, clock)


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows and repeated keys per raw source.

    Rows are first grouped by every column (partial counts per task), then
    by the key column, so no step gathers a whole table or a hot key.
    """
    raw = AudienceBuild.from_dir(spark, source_dir).raw.as_dict()
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        cols = [f.name for f in schema.fields]
        key = None if name == "consent_registry" else cols[0]
        grouped = raw[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
        if key is None:
            summary = grouped.agg(
                F.sum("_c").cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                F.lit(None).cast("long").alias("repeated_keys"),
                F.lit(None).cast("long").alias("conflicting_keys"),
            )
        else:
            per_key = grouped.groupBy(key).agg(
                F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_variants")
            )
            summary = per_key.agg(
                F.sum("_rows").cast("long").alias("rows"),
                F.sum("_variants").cast("long").alias("distinct_rows"),
                F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).cast("long").alias("repeated_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("_variants") > 1)).cast("long").alias("conflicting_keys"),
            )
        parts.append(
            summary.select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
                F.coalesce("distinct_rows", F.lit(0).cast("long")).alias("distinct_rows"),
                (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("long").alias("repeated_rows"),
                "repeated_keys",
                "conflicting_keys",
            )
        )
    return _union(parts)


def consent_orphans_by_padding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consent ids matching no customer after trim and prefix, and whether padding would match."""
    build = AudienceBuild.from_dir(spark, source_dir)
    ids = build.customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    per_raw = (
        build.raw.consent_registry.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("raw_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "raw_id",
            prefixed_id(F.col("raw_id")).alias("staged_id"),
            padded_id(F.col("raw_id")).alias("padded_id"),
            "n",
        )
    )
    unmatched = per_raw.join(ids.withColumnRenamed("customer_id", "staged_id"), "staged_id", "left_anti")
    marker = ids.select(F.col("customer_id").alias("padded_id"), F.lit(True).alias("_m"))
    return unmatched.join(marker, "padded_id", "left").select(
        "raw_id",
        "staged_id",
        "padded_id",
        F.coalesce(F.col("_m"), F.lit(False)).alias("matches_when_padded"),
        "n",
    )


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``row_number``, the 1-based position of each row in its Parquet source.

    Positions come from the scan itself (file path and row index within the
    file); files are ordered by path and offset by the row counts of the
    files before them. The offsets table has one row per file. It is stored,
    so that its size is known and it is broadcast when that is under the
    threshold; otherwise the join is on the file name, where each file's
    rows meet one offset row.
    """
    located = df.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row_index")
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = located.join(materialize(offsets), "_file")
    return numbered.withColumn("row_number", (F.col("_offset") + F.col("_row_index") + 1).cast("long")).drop(
        "_file", "_row_index", "_offset"
    )


def _flagged(rows: DataFrame, reasons: dict[str, object]) -> DataFrame:
    failing = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons.items()]))
    return rows.withColumn("_reasons", failing)


def quarantine_reasons(build: AudienceBuild) -> dict[str, DataFrame]:
    """Staged rows with ``row_number`` and ``_reasons``, the checks each row fails."""
    raw = build.raw
    customers = with_row_numbers(raw.customers)
    staged = {
        "stg_customers": customers.withColumn("subscription_plan", F.lower("subscription_plan")).withColumn(
            "subscription_status", F.lower("subscription_status")
        ),
    }
    events_raw = with_row_numbers(raw.product_events)
    staged["stg_product_events"] = events_raw.withColumn("event_type", F.lower("event_type"))
    ix_raw = with_row_numbers(raw.campaign_interactions)
    staged["stg_campaign_interactions"] = ix_raw.withColumn("channel", F.lower("channel")).withColumn(
        "interaction_type", F.lower("interaction_type")
    )
    consent_raw = with_row_numbers(raw.consent_registry)
    staged["stg_consent_registry"] = consent_raw.withColumn("customer_id", prefixed_id(F.col("customer_id")))
    staged["stg_consent_purpose_code"] = with_row_numbers(raw.consent_purpose_code).select(
        "purpose_code", "name", "legal_ground", "row_number"
    )

    narrow = build.staged()
    known = build.customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    codes = build.purposes.select("purpose_code").where(F.col("purpose_code").isNotNull()).distinct()
    codes = codes.withColumn("_code", F.lit(True))

    # The keys that fail are found without the rest of their rows and stored. As their size is
    # known then, few of them are sent to the whole rows, which are not shuffled for it.
    def repeated(table: str, key: str) -> DataFrame:
        df = narrow[table]
        return materialize(
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(key, F.lit(True).alias("_dup"))
        )

    def unknown(table: str) -> DataFrame:
        ids = narrow[table].select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        return materialize(ids.join(known, "customer_id", "left_anti").withColumn("_orphan", F.lit(True)))

    out = {}
    c = staged["stg_customers"].join(repeated("stg_customers", "customer_id"), "customer_id", "left")
    out["stg_customers"] = _flagged(
        c, {"null_key": F.col("customer_id").isNull(), "duplicate_key": F.col("_dup").isNotNull()}
    ).drop("_dup")
    for table, key, value_cols in (
        ("stg_product_events", "event_id", ["event_type"]),
        ("stg_campaign_interactions", "interaction_id", ["channel", "interaction_type"]),
    ):
        df = staged[table].join(repeated(table, key), key, "left").join(unknown(table), "customer_id", "left")
        bad = F.lit(False)
        for col in value_cols:
            bad = bad | (F.col(col).isNotNull() & ~F.col(col).isin(q.ACCEPTED_VALUES[(table, col)]))
        out[table] = _flagged(
            df,
            {
                "null_key": F.col(key).isNull() | F.col("customer_id").isNull(),
                "bad_value": bad,
                "orphan": F.col("_orphan").isNotNull(),
                "duplicate_key": F.col("_dup").isNotNull(),
            },
        ).drop("_dup", "_orphan")
    cons = staged["stg_consent_registry"].join(unknown("stg_consent_registry"), "customer_id", "left").join(codes, "purpose_code", "left")
    out["stg_consent_registry"] = _flagged(
        cons,
        {
            "null_key": F.col("customer_id").isNull() | F.col("purpose_code").isNull(),
            "orphan": F.col("_orphan").isNotNull()
            | (F.col("purpose_code").isNotNull() & F.col("_code").isNull()),
        },
    ).drop("_orphan", "_code")
    out["stg_consent_purpose_code"] = staged["stg_consent_purpose_code"].withColumn(
        "_reasons", F.array().cast("array<string>")
    )
    return out


def staging_quarantine(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Split staged rows into clean tables and a quarantine of (table_name, row_number, reason)."""
    wh = Warehouse(spark, warehouse_dir or new_work_dir(spark, "warehouse"))
    build = AudienceBuild.from_dir(spark, source_dir)
    flagged = quarantine_reasons(build)
    staged_cols = {name: df.columns for name, df in build.staged().items()}
    staged_cols["stg_consent_purpose_code"] = STAGED_PURPOSES.fieldNames()
    quarantine = None
    for table, df in flagged.items():
        df = materialize(df)
        clean = df.where(F.size("_reasons") == 0).select(*staged_cols[table])
        wh.write(clean, "staging", table)
        rows = df.select(F.lit(table).alias("table_name"), "row_number", F.explode("_reasons").alias("reason"))
        quarantine = rows if quarantine is None else quarantine.unionByName(rows)
    return wh.write(quarantine, "staging", "quarantine")
