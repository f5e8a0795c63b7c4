"""Staging: light, row-preserving normalisation of the raw sources.

Staging never filters or deduplicates; repeated rows and orphans survive so
the quality checks can see them. Only case is normalised (and the consent id
is trimmed and prefixed); values are otherwise passed through unchanged, the
JSON event properties included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.functions.ids import padded_id, prefixed_id


def stage_customers(raw: DataFrame) -> DataFrame:
    """Lower-case plan and status (no trimming); keep every row."""
    return raw.select(
        "customer_id",
        "email",
        "phone_number",
        "signup_date",
        F.lower("subscription_plan").alias("subscription_plan"),
        F.lower("subscription_status").alias("subscription_status"),
        "status_change_date",
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Lower-case the event type; properties stay unparsed text."""
    return raw.select(
        "event_id",
        "customer_id",
        F.lower("event_type").alias("event_type"),
        "event_ts",
        "event_properties",
    )


def stage_interactions(raw: DataFrame) -> DataFrame:
    """Lower-case channel and funnel stage."""
    return raw.select(
        "interaction_id",
        "customer_id",
        "campaign_id",
        F.lower("channel").alias("channel"),
        F.lower("interaction_type").alias("interaction_type"),
        "interaction_ts",
    )


def stage_consent(raw: DataFrame, pad: bool = False) -> DataFrame:
    """Turn the raw customer number into a customer id.

    By default the number is trimmed and prefixed (``42`` -> ``CUST_42``),
    which leaves unpadded numbers unmatched. ``pad=True`` zero-pads to six
    digits first (``42`` -> ``CUST_000042``), as the audience explorer does.
    """
    to_id = padded_id if pad else prefixed_id
    return raw.select(
        to_id(F.col("customer_id")).alias("customer_id"),
        "purpose_code",
        "consent_ts",
    )


def stage_revocations(raw: DataFrame, pad: bool = False) -> DataFrame:
    """Withdrawn consents, with ids staged as ``stage_consent`` does."""
    to_id = padded_id if pad else prefixed_id
    return raw.select(to_id(F.col("customer_id")).alias("customer_id"), "purpose_code", "revoked_ts")


def stage_purposes(raw: DataFrame) -> DataFrame:
    """Project code, name and legal ground unchanged."""
    return raw.select("purpose_code", "name", "legal_ground")


def staged_tables(raw) -> dict[str, DataFrame]:
    """All five staged tables of a ``RawSources``, by their table names."""
    return {
        "stg_customers": stage_customers(raw.customers),
        "stg_product_events": stage_events(raw.product_events),
        "stg_campaign_interactions": stage_interactions(raw.campaign_interactions),
        "stg_consent_registry": stage_consent(raw.consent_registry),
        "stg_consent_purpose_code": stage_purposes(raw.consent_purpose_code),
    }
