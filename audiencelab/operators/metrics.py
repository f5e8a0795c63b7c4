"""Rolling engagement metrics per customer at one anchor.

All metrics are conditional aggregates evaluated at a single anchor ``T``;
there is no window function. Every event-based metric comes out of *one*
``groupBy(customer_id).agg(...)`` over the events and both campaign metrics
out of one over the interactions, so each log is scanned and shuffled once,
after map-side partial aggregation. That also makes a very active account
harmless: its rows are combined inside each map task before the shuffle.

Three presets reproduce the three ways the audience build computes metrics
(``ASOF``, ``LIVE``, ``PREVIEW``); ``ASOF_BOUNDED`` is the as-of preset with
recency taken only from events at or before ``T``.

Distinct active days over a bounded window are counted with a bitmask:
each in-window event sets bit ``datediff(date(T), date(ts))`` and the
aggregate is a ``bit_or``, which is a fixed-width, code-generated partial
aggregate. Open-ended windows (the live preset) fall back to an exact
``collect_set`` of dates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelab.functions.time import date_lit, days_before, in_window, ts_lit

LOGIN = "login"
SUPPORT_TICKET = "support_ticket"
DELIVERED = "delivered"
OPENED = "opened"

# Dates that one day mask holds; longer windows take several masks.
_MASK_BITS = 63


@dataclass(frozen=True)
class MetricMode:
    """How windows, recency and output columns behave in one preset."""

    name: str
    open_ended: bool = False
    login_window_days: int = 30
    event_window_days: int | None = None
    recency: str = "calendar"
    recency_bounded: bool = False
    missing_recency: int | None = None
    logins_14: bool = True
    anchor_column: bool = True
    percentage: bool = True
    recent_days: int = 14
    ticket_days: int = 90
    campaign_days: int = 60


ASOF = MetricMode("asof")
ASOF_BOUNDED = replace(ASOF, name="asof_bounded", recency_bounded=True)
LIVE = MetricMode("live", open_ended=True, logins_14=False, anchor_column=False)
PREVIEW = MetricMode(
    "preview",
    login_window_days=90,
    event_window_days=90,
    recency="elapsed",
    missing_recency=999,
    percentage=False,
)


def _upper(anchor: dt.datetime, mode: MetricMode) -> dt.datetime | None:
    return None if mode.open_ended else anchor


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _day_masks(cond: Column, ts: Column, anchor: dt.datetime, days: int) -> Column:
    """Which of the last ``days`` dates before the anchor have a row, as an array of bit masks."""
    offset = F.datediff(date_lit(anchor.date()), F.to_date(ts))
    masks = []
    for first in range(0, days + 1, _MASK_BITS):
        inside = cond & offset.between(first, first + _MASK_BITS - 1) if days >= _MASK_BITS else cond
        masks.append(F.bit_or(F.when(inside, F.call_function("shiftleft", F.lit(1).cast("long"), offset - first))))
    return F.array(*masks)


def _days_from_masks(masks: Column) -> Column:
    days = F.aggregate(masks, F.lit(0), lambda total, mask: total + F.coalesce(F.bit_count(mask), F.lit(0)))
    return F.coalesce(days, F.lit(0)).cast("long")


def event_metric_columns(anchor: dt.datetime, mode: MetricMode = ASOF, suffix: str = "") -> list[Column]:
    """Aggregate expressions over staged events, one per event metric.

    Produces ``logins_last_30_days``, optionally ``logins_last_14_days``,
    ``last_ts``, ``support_tickets_last_90_days`` and the two active-day
    counts (as masks or sets, finished by ``event_metric_values``), each
    name followed by ``suffix``.
    """
    ts = F.col("event_ts")
    etype = F.col("event_type")
    upper = _upper(anchor, mode)
    recent_start = days_before(anchor, mode.recent_days)
    prior_start = days_before(anchor, 2 * mode.recent_days)

    aggs = [
        _count_if((etype == LOGIN) & in_window(ts, days_before(anchor, mode.login_window_days), upper))
        .alias("logins_last_30_days" + suffix),
    ]
    if mode.logins_14:
        aggs.append(
            _count_if((etype == LOGIN) & in_window(ts, recent_start, upper)).alias("logins_last_14_days" + suffix)
        )
    if mode.event_window_days is not None:
        last = F.max(F.when(in_window(ts, days_before(anchor, mode.event_window_days), anchor), ts))
    elif mode.recency_bounded:
        last = F.max(F.when(ts <= ts_lit(anchor), ts))
    else:
        last = F.max(ts)
    aggs.append(last.alias("last_ts" + suffix))
    aggs.append(
        _count_if((etype == SUPPORT_TICKET) & in_window(ts, days_before(anchor, mode.ticket_days), upper))
        .alias("support_tickets_last_90_days" + suffix)
    )
    recent = in_window(ts, recent_start, upper)
    if mode.open_ended:
        aggs.append(F.collect_set(F.when(recent, F.to_date(ts))).alias("_recent_days" + suffix))
    else:
        aggs.append(_day_masks(recent, ts, anchor, mode.recent_days).alias("_recent_days" + suffix))
    prior = in_window(ts, prior_start, recent_start, end_inclusive=False)
    aggs.append(_day_masks(prior, ts, anchor, 2 * mode.recent_days).alias("_prior_days" + suffix))
    return aggs


def event_metric_values(anchor: dt.datetime, mode: MetricMode = ASOF, suffix: str = "") -> dict[str, Column]:
    """Published event metrics from the aggregate columns of ``event_metric_columns``."""
    if mode.open_ended:
        recent = F.size("_recent_days" + suffix).cast("long")
    else:
        recent = _days_from_masks(F.col("_recent_days" + suffix))
    last = F.col("last_ts" + suffix)
    if mode.recency == "elapsed":
        recency = F.timestamp_diff("DAY", last, ts_lit(anchor)).cast("long")
    else:
        recency = F.datediff(date_lit(anchor.date()), F.to_date(last)).cast("long")
    out = {"logins_last_30_days": F.col("logins_last_30_days" + suffix)}
    if mode.logins_14:
        out["logins_last_14_days"] = F.col("logins_last_14_days" + suffix)
    out["days_since_last_activity"] = recency
    out["support_tickets_last_90_days"] = F.col("support_tickets_last_90_days" + suffix)
    out["active_days_last_14_days"] = recent
    out["active_days_prior_14_days"] = _days_from_masks(F.col("_prior_days" + suffix))
    return out


def _windowed(stg_events: DataFrame, anchors: list[dt.datetime], mode: MetricMode) -> DataFrame:
    events = stg_events.where(F.col("customer_id").isNotNull())
    if mode.event_window_days is not None:
        start = days_before(min(anchors), mode.event_window_days)
        events = events.where(in_window(F.col("event_ts"), start, max(anchors)))
    return events


def event_metrics(stg_events: DataFrame, anchor: dt.datetime, mode: MetricMode = ASOF) -> DataFrame:
    """One row per distinct non-NULL customer id of the events, all event metrics.

    Only the preview preset restricts the scan to a window (its metrics are
    defined over that window). The other presets must see all history,
    because recency looks at the latest event ever.
    """
    agg = _windowed(stg_events, [anchor], mode).groupBy("customer_id").agg(*event_metric_columns(anchor, mode))
    values = event_metric_values(anchor, mode)
    return agg.select("customer_id", *[v.alias(k) for k, v in values.items()])


def campaign_count_columns(anchor: dt.datetime, mode: MetricMode = ASOF, suffix: str = "") -> list[Column]:
    """Delivered and opened counts in the trailing campaign window."""
    ts = F.col("interaction_ts")
    itype = F.col("interaction_type")
    window = in_window(ts, days_before(anchor, mode.campaign_days), _upper(anchor, mode))
    return [
        _count_if((itype == DELIVERED) & window).alias("total_delivered_last_60_days" + suffix),
        _count_if((itype == OPENED) & window).alias("total_opened_last_60_days" + suffix),
    ]


def campaign_counts(
    stg_interactions: DataFrame,
    anchor: dt.datetime,
    mode: MetricMode = ASOF,
    every_customer: bool = True,
) -> DataFrame:
    """Delivered and opened rows per customer in the trailing campaign window.

    With ``every_customer`` each customer with any interaction gets a row
    (zero counts included). Without it, rows outside the window or of other
    stages are dropped before the shuffle; the timestamp bound then reaches
    the Parquet scan as a pushed filter.
    """
    rows = stg_interactions.where(F.col("customer_id").isNotNull())
    if not every_customer:
        rows = _campaign_rows(rows, [anchor], mode)
    return rows.groupBy("customer_id").agg(*campaign_count_columns(anchor, mode))


def _campaign_rows(rows: DataFrame, anchors: list[dt.datetime], mode: MetricMode) -> DataFrame:
    ts = F.col("interaction_ts")
    start = days_before(min(anchors), mode.campaign_days)
    end = None if mode.open_ended else max(anchors)
    return rows.where(in_window(ts, start, end) & F.col("interaction_type").isin(DELIVERED, OPENED))


def open_rate(opened: Column, delivered: Column) -> Column:
    """Opened over delivered as a double; 0.0 without deliveries (may exceed 1)."""
    return F.when(delivered > 0, opened.cast("double") / delivered.cast("double")).otherwise(F.lit(0.0))


def percentage(rate: Column) -> Column:
    """Rate times 100 rounded half away from zero to two places."""
    return F.round(rate * F.lit(100.0), 2)


def open_rates(counts: DataFrame) -> DataFrame:
    """Open rate and percentage from ``campaign_counts`` output."""
    rate = open_rate(F.col("total_opened_last_60_days"), F.col("total_delivered_last_60_days"))
    return counts.select(
        "customer_id",
        rate.alias("campaign_open_rate_last_60_days"),
        percentage(rate).alias("campaign_open_rate_last_60_days_percentage"),
    )


METRIC_COLUMNS = [
    "logins_last_30_days",
    "logins_last_14_days",
    "days_since_last_activity",
    "support_tickets_last_90_days",
    "active_days_last_14_days",
    "active_days_prior_14_days",
    "campaign_open_rate_last_60_days",
    "campaign_open_rate_last_60_days_percentage",
]


def metric_output_columns(mode: MetricMode) -> list[str]:
    cols = ["customer_id"] + (["as_of_timestamp"] if mode.anchor_column else [])
    for name in METRIC_COLUMNS:
        if name == "logins_last_14_days" and not mode.logins_14:
            continue
        if name.endswith("_percentage") and not mode.percentage:
            continue
        cols.append(name)
    return cols


def final_metric_values(anchor: dt.datetime, mode: MetricMode, suffix: str = "") -> dict[str, Column]:
    """Output metric columns (without the id) after the left joins, with defaults."""
    zero = F.lit(0).cast("long")
    ev = event_metric_values(anchor, mode, suffix)
    delivered = F.coalesce(F.col("total_delivered_last_60_days" + suffix), zero)
    opened = F.coalesce(F.col("total_opened_last_60_days" + suffix), zero)
    rate = open_rate(opened, delivered)
    recency = ev["days_since_last_activity"]
    if mode.missing_recency is not None:
        recency = F.coalesce(recency, F.lit(mode.missing_recency).cast("long"))
    exprs = {
        "as_of_timestamp": ts_lit(anchor),
        "logins_last_30_days": F.coalesce(ev["logins_last_30_days"], zero),
        "logins_last_14_days": F.coalesce(ev["logins_last_14_days"], zero) if mode.logins_14 else None,
        "days_since_last_activity": recency,
        "support_tickets_last_90_days": F.coalesce(ev["support_tickets_last_90_days"], zero),
        "active_days_last_14_days": F.coalesce(ev["active_days_last_14_days"], zero),
        "active_days_prior_14_days": F.coalesce(ev["active_days_prior_14_days"], zero),
        "campaign_open_rate_last_60_days": rate,
        "campaign_open_rate_last_60_days_percentage": percentage(rate),
    }
    return {c: exprs[c] for c in metric_output_columns(mode)[1:]}


def customer_metrics_wide(
    stg_customers: DataFrame | None,
    stg_events: DataFrame,
    stg_interactions: DataFrame,
    specs: list[tuple[dt.datetime, MetricMode]],
    base: DataFrame | None = None,
) -> tuple[DataFrame, list[dict[str, Column]]]:
    """One row per distinct customer id carrying the metrics of several
    (anchor, preset) pairs, from one scan and one shuffle of each log.

    ``base`` replaces the distinct ids of ``stg_customers`` as the rows the
    aggregates attach to (for instance distinct profile rows, already
    partitioned by ``customer_id``); the aggregates hold one row per id, so
    they never fan out. Returns the joined frame and, per pair, its output
    columns (without the id) by name, as expressions over that frame.
    """
    if base is None:
        ids = stg_customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    else:
        ids = base
    events = stg_events.where(F.col("customer_id").isNotNull())
    if all(mode.event_window_days is not None for _, mode in specs):
        start = min(days_before(a, mode.event_window_days) for a, mode in specs)
        events = events.where(in_window(F.col("event_ts"), start, max(a for a, _ in specs)))
    ev_aggs = [c for i, (a, mode) in enumerate(specs) for c in event_metric_columns(a, mode, f"__{i}")]
    ev = events.groupBy("customer_id").agg(*ev_aggs)
    ts = F.col("interaction_ts")
    start = min(days_before(a, mode.campaign_days) for a, mode in specs)
    end = None if any(mode.open_ended for _, mode in specs) else max(a for a, _ in specs)
    ix_rows = stg_interactions.where(
        F.col("customer_id").isNotNull()
        & in_window(ts, start, end)
        & F.col("interaction_type").isin(DELIVERED, OPENED)
    )
    ix_aggs = [c for i, (a, mode) in enumerate(specs) for c in campaign_count_columns(a, mode, f"__{i}")]
    ix = ix_rows.groupBy("customer_id").agg(*ix_aggs)
    joined = ids.join(ev, "customer_id", "left").join(ix, "customer_id", "left")
    return joined, [final_metric_values(a, mode, f"__{i}") for i, (a, mode) in enumerate(specs)]


def customer_metrics_at(
    stg_customers: DataFrame,
    stg_events: DataFrame,
    stg_interactions: DataFrame,
    anchors: list[dt.datetime],
    mode: MetricMode = ASOF,
) -> DataFrame:
    """Metrics rows per distinct customer id for each of several anchors.

    All anchors share one scan and one shuffle of each log: the aggregate
    carries one set of conditional aggregates per anchor, and the wide
    per-customer row is then exploded into one row per anchor. Output rows
    equal those of ``customer_metrics`` at each anchor.
    """
    joined, values = customer_metrics_wide(stg_customers, stg_events, stg_interactions, [(a, mode) for a in anchors])
    aliased = [[col.alias(name) for name, col in v.items()] for v in values]
    if len(aliased) == 1:
        return joined.select("customer_id", *aliased[0])
    return joined.select("customer_id", F.inline(F.array(*[F.struct(*v) for v in aliased])))


def customer_metrics(
    stg_customers: DataFrame,
    stg_events: DataFrame,
    stg_interactions: DataFrame,
    anchor: dt.datetime,
    mode: MetricMode = ASOF,
) -> DataFrame:
    """One row per distinct customer id with every metric of ``mode``.

    Both logs are aggregated to one row per customer *before* the joins, so
    the joins are one-to-one on ``customer_id`` and share its hash
    partitioning. Counts default to 0 and rates to 0.0; recency stays NULL
    without events (999 in the preview preset). Activity of ids unknown to
    the customers table is dropped by the joins.
    """
    return customer_metrics_at(stg_customers, stg_events, stg_interactions, [anchor], mode)
