"""Keyed upsert of a source frame into a target frame.

Plain Parquet has no ``MERGE``; the merged table is computed as a new
frame and written as a new version by the caller. Source keys that are
NULL or held by several rows are quarantined: merging them would be
ambiguous.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.session import materialize


def split_source(source: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(mergeable rows, quarantined rows with their ``reason``) of ``source``.

    Rows with a NULL key (``null_key``) are quarantined without a shuffle. The
    others are counted per key with a partial aggregation, so a key held by a
    third of the rows costs one count per task. Keys with several rows
    (``duplicate_key``) are stored before they are joined back: between two
    stored inputs, adaptive execution can split a hot key across tasks.
    """
    keys = list(keys)
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    null_rows = source.where(has_null)
    keyed = source.where(~has_null)
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_key_rows"))
    repeated = materialize(counts.where(F.col("_key_rows") > 1).select(*keys))
    unique = keyed.join(repeated, keys, "left_anti")
    rejected = keyed.join(repeated, keys, "left_semi").withColumn("reason", F.lit("duplicate_key"))
    return unique, null_rows.withColumn("reason", F.lit("null_key")).unionByName(rejected)


def merge_keyed(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    delete_missing: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(merged table, quarantined source rows).

    Matched keys take the source row, new keys are inserted, and other
    target rows are kept unchanged; with ``delete_missing`` the result is
    exactly the mergeable source rows. Without a target the source creates
    it. Merging the same source twice gives the same table.
    """
    unique, quarantined = split_source(source, keys)
    if target is None or delete_missing:
        return unique, quarantined
    kept = target.join(unique.select(*keys), list(keys), "left_anti")
    return kept.unionByName(unique.select(*target.columns)), quarantined
