"""Consenting customers.

Two rules exist. The marts count consent to *any* purpose known to the
lookup, whatever its legal ground. The audience explorer counts only the
four marketing purposes and pads ids before matching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Purpose codes of the marketing consents: email, push, SMS and social ads.
MARKETING_PURPOSES = ("PP_011", "PP_012", "PP_013", "PP_014")


def consenting_any_purpose(stg_consent: DataFrame, stg_purposes: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids with a grant whose code is in the lookup.

    A semi-join keeps each grant at most once, however often a code repeats
    in the lookup. The distinct is partially aggregated before its shuffle.
    """
    grants = stg_consent.where(F.col("customer_id").isNotNull())
    return grants.join(stg_purposes.select("purpose_code"), "purpose_code", "left_semi").select("customer_id").distinct()


def consenting_for_codes(stg_consent: DataFrame, codes: Sequence[str] = MARKETING_PURPOSES) -> DataFrame:
    """Distinct non-NULL customer ids holding one of ``codes`` (exact match)."""
    return (
        stg_consent.where(F.col("customer_id").isNotNull() & F.col("purpose_code").isin(list(codes)))
        .select("customer_id")
        .distinct()
    )


def legal_ground_mix(segments: DataFrame, stg_consent: DataFrame, stg_purposes: DataFrame) -> DataFrame:
    """Eligible customers per legal ground of their consents, and their share.

    A customer counts once under every legal ground of a purpose they
    granted, so the shares of all grounds can sum to more than one. Grants
    are reduced to distinct (customer, purpose) pairs before they meet the
    lookup, and to distinct (customer, ground) pairs before they meet the
    eligible customers, so a customer with many grants adds one row per
    ground to the shuffles. One rollup over the joined rows yields both the
    per-ground counts and the eligible total, so the mart is computed once;
    the final window runs over one row per legal ground, a number bounded by
    the purpose lookup, not by the data.
    """
    eligible = segments.where(F.col("is_eligible")).select("customer_id").distinct()
    grants = (
        stg_consent.where(F.col("customer_id").isNotNull() & F.col("purpose_code").isNotNull())
        .select("customer_id", "purpose_code")
        .distinct()
    )
    grounds = (
        grants.join(stg_purposes.select("purpose_code", "legal_ground").distinct(), "purpose_code")
        .select("customer_id", "legal_ground")
        .distinct()
        .withColumn("has_ground", F.lit(True))
    )
    # Levels of the rollup: 0 is one (has_ground, legal_ground) pair, 3 the grand total.
    counts = (
        eligible.join(grounds, "customer_id", "left")
        .rollup("has_ground", "legal_ground")
        .agg(F.count_distinct("customer_id").alias("customers"), F.grouping_id().alias("level"))
    )
    total = F.max(F.when(F.col("level") == 3, F.col("customers"))).over(Window.partitionBy())
    return (
        counts.withColumn("eligible_customers", total)
        .where((F.col("level") == 0) & F.col("has_ground"))
        .select(
            "legal_ground",
            F.col("customers").cast("long").alias("customers"),
            F.col("eligible_customers").cast("long").alias("eligible_customers"),
            F.when(F.col("eligible_customers") > 0, F.col("customers") / F.col("eligible_customers"))
            .otherwise(F.lit(0.0))
            .alias("share_of_eligible"),
        )
    )
