"""One audience build over a folder of raw sources.

``AudienceBuild`` reads the five raw tables once and hands out the staged
tables, metrics, consent sets, profiles and marts at any anchor. Everything
stays lazy: each job composes a single logical plan and Catalyst prunes
what that job does not need.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.time import DEFAULT_AS_OF_DATE, parse_anchor
from audiencelab.operators import consent as consent_ops
from audiencelab.operators import metrics as metric_ops
from audiencelab.operators import segments as segment_ops
from audiencelab.operators import staging
from audiencelab.sources.tables import RawSources

NOW_CONF = "audiencelab.now"


def capture_now(spark: SparkSession, now: str | dt.datetime | None = None) -> dt.datetime:
    """The run's clock reading, taken once.

    An explicit ``now`` wins; otherwise the session setting ``audiencelab.now``
    (to rerun a live build reproducibly); otherwise the UTC wall clock.
    """
    if now is not None:
        return parse_anchor(now)
    configured = spark.conf.get(NOW_CONF, None)
    if configured:
        return parse_anchor(configured)
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def as_of_anchor(as_of_date: str | dt.date | dt.datetime = DEFAULT_AS_OF_DATE) -> dt.datetime:
    return parse_anchor(as_of_date)


class AudienceBuild:
    """Staged tables and derived frames of one set of raw sources."""

    def __init__(self, spark: SparkSession, raw: RawSources):
        self.spark = spark
        self.raw = raw
        self._consenting: dict[str, DataFrame] = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "AudienceBuild":
        return cls(spark, RawSources.from_dir(spark, source_dir))

    @classmethod
    def from_staged(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> "AudienceBuild":
        """A build over stored staged tables, by the names that ``staged`` gives them."""
        build = cls(spark, None)
        build.customers = tables["stg_customers"]
        build.events = tables["stg_product_events"]
        build.interactions = tables["stg_campaign_interactions"]
        build.consent = tables["stg_consent_registry"]
        build.purposes = tables["stg_consent_purpose_code"]
        return build

    @cached_property
    def customers(self) -> DataFrame:
        return staging.stage_customers(self.raw.customers)

    @cached_property
    def events(self) -> DataFrame:
        return staging.stage_events(self.raw.product_events)

    @cached_property
    def interactions(self) -> DataFrame:
        return staging.stage_interactions(self.raw.campaign_interactions)

    @cached_property
    def consent(self) -> DataFrame:
        return staging.stage_consent(self.raw.consent_registry)

    @cached_property
    def consent_padded(self) -> DataFrame:
        return staging.stage_consent(self.raw.consent_registry, pad=True)

    @cached_property
    def purposes(self) -> DataFrame:
        return staging.stage_purposes(self.raw.consent_purpose_code)

    def staged(self) -> dict[str, DataFrame]:
        return {
            "stg_customers": self.customers,
            "stg_product_events": self.events,
            "stg_campaign_interactions": self.interactions,
            "stg_consent_registry": self.consent,
            "stg_consent_purpose_code": self.purposes,
        }

    def consenting(self, rule: str = "any") -> DataFrame:
        """Consenting ids: ``any`` known purpose, ``marketing`` codes on padded
        ids (the explorer's rule), or ``marketing_unpadded``. Built once per rule."""
        if rule not in self._consenting:
            if rule == "any":
                frame = consent_ops.consenting_any_purpose(self.consent, self.purposes)
            elif rule == "marketing":
                frame = consent_ops.consenting_for_codes(self.consent_padded)
            elif rule == "marketing_unpadded":
                frame = consent_ops.consenting_for_codes(self.consent)
            else:
                raise ValueError(f"unknown consent rule: {rule}")
            self._consenting[rule] = frame
        return self._consenting[rule]

    def metrics(self, anchor: dt.datetime, mode: metric_ops.MetricMode = metric_ops.ASOF) -> DataFrame:
        return metric_ops.customer_metrics(self.customers, self.events, self.interactions, anchor, mode)

    def metrics_at(self, anchors: list[dt.datetime], mode: metric_ops.MetricMode = metric_ops.ASOF) -> DataFrame:
        """Metrics rows for several anchors from one scan of each log."""
        return metric_ops.customer_metrics_at(self.customers, self.events, self.interactions, anchors, mode)

    def profiles_at(
        self,
        anchors: list[dt.datetime],
        mode: metric_ops.MetricMode = metric_ops.ASOF,
        consent_rule: str = "any",
    ) -> DataFrame:
        """Distinct staged customer rows with metrics at each anchor and ``has_consent``.

        The log aggregates attach directly to the distinct rows, so the
        customers are shuffled once and every join is on ``customer_id``.
        """
        rows = segment_ops.distinct_profile_rows(self.customers)
        joined, values = metric_ops.customer_metrics_wide(
            None, self.events, self.interactions, [(a, mode) for a in anchors], base=rows
        )
        profile_cols = [F.col(c) for c in segment_ops.PROFILE_COLUMNS]
        if len(values) == 1:
            with_metrics = joined.select(*profile_cols, *[v.alias(k) for k, v in values[0].items()])
        else:
            per_anchor = [F.struct(*[v.alias(k) for k, v in named.items()]) for named in values]
            with_metrics = joined.select(*profile_cols, F.inline(F.array(*per_anchor)))
        return segment_ops.attach_consent(with_metrics, self.consenting(consent_rule))

    def segments_at(self, anchors: list[dt.datetime], keep: str = "eligible") -> DataFrame:
        """As-of marts at several anchors in one plan, told apart by ``as_of_timestamp``."""
        return segment_ops.segment_mart(self.profiles_at(anchors), None, metric_ops.ASOF, keep=keep)

    def segments_from(self, metrics: DataFrame, anchor: dt.datetime, mode: metric_ops.MetricMode) -> DataFrame:
        """The mart over a stored metrics table of the same anchor, without reading the logs."""
        profile = segment_ops.customer_profile(self.customers, metrics, self.consenting("any"))
        return segment_ops.segment_mart(profile, anchor, mode)

    def profile(
        self,
        anchor: dt.datetime,
        mode: metric_ops.MetricMode = metric_ops.ASOF,
        consent_rule: str = "any",
    ) -> DataFrame:
        return self.profiles_at([anchor], mode, consent_rule)

    def segments(
        self,
        anchor: dt.datetime,
        mode: metric_ops.MetricMode = metric_ops.ASOF,
        consent_rule: str | None = None,
        keep: str | None = None,
    ) -> DataFrame:
        preview = mode is metric_ops.PREVIEW
        if consent_rule is None:
            consent_rule = "marketing" if preview else "any"
        if keep is None:
            keep = "all" if preview else "eligible"
        profile = self.profile(anchor, mode, consent_rule)
        return segment_ops.segment_mart(profile, anchor, mode, keep=keep)
