-- stg_campaign_interactions: staged rows, one per raw row
WITH stg_campaign_interactions AS (
    SELECT interaction_id, customer_id, campaign_id, lower(channel) AS channel,
           lower(interaction_type) AS interaction_type, interaction_ts
    FROM campaign_interactions
)
SELECT * FROM stg_campaign_interactions
