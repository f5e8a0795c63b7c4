"""Declared schemas of the five raw sources and their staged forms.

Nothing is ever inferred: ids such as ``000123`` must stay text, and
timestamps are zoneless (``timestamp_ntz``) so a session time zone cannot
move them. Every column is nullable; the quality checks enforce constraints
after staging.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("subscription_plan", T.StringType()),
        T.StructField("subscription_status", T.StringType()),
        T.StructField("status_change_date", T.DateType()),
    ]
)

PRODUCT_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("event_properties", T.StringType()),
    ]
)

CAMPAIGN_INTERACTIONS = T.StructType(
    [
        T.StructField("interaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("interaction_ts", T.TimestampNTZType()),
    ]
)

CONSENT_REGISTRY = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("purpose_code", T.StringType()),
        T.StructField("consent_ts", T.TimestampNTZType()),
    ]
)

CONSENT_PURPOSE_CODE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("purpose_code", T.StringType()),
        T.StructField("legal_ground", T.StringType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "product_events": PRODUCT_EVENTS,
    "campaign_interactions": CAMPAIGN_INTERACTIONS,
    "consent_registry": CONSENT_REGISTRY,
    "consent_purpose_code": CONSENT_PURPOSE_CODE,
}

# What was held earlier: status periods and withdrawn consents. Only jobs that look back read these.
HISTORY_SCHEMAS: dict[str, T.StructType] = {
    "customer_status_history": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("valid_from", T.DateType()),
            T.StructField("valid_to", T.DateType()),
        ]
    ),
    "consent_revocations": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("purpose_code", T.StringType()),
            T.StructField("revoked_ts", T.TimestampNTZType()),
        ]
    ),
}

# Staged purpose lookup puts the key first.
STAGED_PURPOSES = T.StructType(
    [
        T.StructField("purpose_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("legal_ground", T.StringType()),
    ]
)

# Timestamp column of each source that records when its rows happened; the
# freshness checks grade these.
LOADED_AT = {
    "product_events": "event_ts",
    "campaign_interactions": "interaction_ts",
    "consent_registry": "consent_ts",
}

# Key column of each keyed raw source (the consent registry has none).
SOURCE_KEYS = {
    "customers": "customer_id",
    "product_events": "event_id",
    "campaign_interactions": "interaction_id",
    "consent_registry": None,
    "consent_purpose_code": "name",
}
