-- dq_accepted_values: staged values outside the declared lists
WITH stg_product_events AS (
    WITH stg_product_events AS (
        SELECT event_id, customer_id, lower(event_type) AS event_type, event_ts, event_properties
        FROM product_events
    )
    SELECT * FROM stg_product_events
),
stg_campaign_interactions AS (
    WITH stg_campaign_interactions AS (
        SELECT interaction_id, customer_id, campaign_id, lower(channel) AS channel,
               lower(interaction_type) AS interaction_type, interaction_ts
        FROM campaign_interactions
    )
    SELECT * FROM stg_campaign_interactions
),
stg_consent_purpose_code AS (
    WITH stg_consent_purpose_code AS (
        SELECT purpose_code, name, legal_ground FROM consent_purpose_code
    )
    SELECT * FROM stg_consent_purpose_code
)
SELECT 'stg_product_events' AS table_name, 'event_type' AS column_name, event_type AS value, count(*) AS n
FROM stg_product_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('login', 'stream_start', 'feature_use', 'support_ticket')
GROUP BY event_type
UNION ALL
SELECT 'stg_campaign_interactions', 'channel', channel, count(*)
FROM stg_campaign_interactions
WHERE channel IS NOT NULL AND channel NOT IN ('email', 'push', 'sms', 'paid_social')
GROUP BY channel
UNION ALL
SELECT 'stg_campaign_interactions', 'interaction_type', interaction_type, count(*)
FROM stg_campaign_interactions
WHERE interaction_type IS NOT NULL AND interaction_type NOT IN ('sent', 'delivered', 'opened', 'clicked', 'unsubscribed')
GROUP BY interaction_type
UNION ALL
SELECT 'stg_consent_purpose_code', 'legal_ground', legal_ground, count(*)
FROM stg_consent_purpose_code
WHERE legal_ground IS NOT NULL
  AND legal_ground NOT IN ('Legal Obligation', 'Performance of contract', 'Legitimate interest', 'Consent')
GROUP BY legal_ground
