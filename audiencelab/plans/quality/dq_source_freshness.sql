-- dq_source_freshness: age of the newest row per timestamped source, graded
WITH newest AS (
    SELECT 'product_events' AS source, max(event_ts) AS max_loaded_at FROM product_events
    UNION ALL SELECT 'campaign_interactions', max(interaction_ts) FROM campaign_interactions
    UNION ALL SELECT 'consent_registry', max(consent_ts) FROM consent_registry
),
aged AS (
    SELECT source, max_loaded_at,
           CAST(floor(date_diff('microsecond', max_loaded_at, ${now}) / 1000000.0) AS BIGINT) AS age_seconds
    FROM newest
)
SELECT source, max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'error'
            WHEN age_seconds <= 86400 THEN 'pass'
            WHEN age_seconds <= 172800 THEN 'warn'
            ELSE 'error' END AS status
FROM aged
