"""Reading the raw sources from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from audiencelab.sources.schemas import HISTORY_SCHEMAS, RAW_SCHEMAS


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw source, ``<source_dir>/<name>.parquet``, with its declared schema.

    Only the columns a later ``select`` keeps are read: Parquet scans prune
    columns and take pushed-down filters.
    """
    schema = (RAW_SCHEMAS | HISTORY_SCHEMAS)[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawSources:
    """The five raw inputs of the audience build."""

    customers: DataFrame
    product_events: DataFrame
    campaign_interactions: DataFrame
    consent_registry: DataFrame
    consent_purpose_code: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "RawSources":
        return cls(**{name: read_source(spark, source_dir, name) for name in RAW_SCHEMAS})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_SCHEMAS}
