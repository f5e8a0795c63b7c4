-- campaign_funnel: rows, distinct interactions and distinct customers per campaign, channel and stage
WITH stg_campaign_interactions AS (
    WITH stg_campaign_interactions AS (
        SELECT interaction_id, customer_id, campaign_id, lower(channel) AS channel,
               lower(interaction_type) AS interaction_type, interaction_ts
        FROM campaign_interactions
    )
    SELECT * FROM stg_campaign_interactions
)
SELECT campaign_id, channel, interaction_type,
       count(*) AS interactions,
       count(DISTINCT interaction_id) AS distinct_interactions,
       count(DISTINCT customer_id) AS customers
FROM stg_campaign_interactions
GROUP BY 1, 2, 3
