-- approx_campaign_reach_exact: exact distinct customers each campaign delivered to
WITH stg_campaign_interactions AS (
    WITH stg_campaign_interactions AS (
        SELECT interaction_id, customer_id, campaign_id, lower(channel) AS channel,
               lower(interaction_type) AS interaction_type, interaction_ts
        FROM campaign_interactions
    )
    SELECT * FROM stg_campaign_interactions
)
SELECT campaign_id, CAST(count(DISTINCT customer_id) AS DOUBLE) AS reach
FROM stg_campaign_interactions
WHERE interaction_type = 'delivered' AND campaign_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY campaign_id
