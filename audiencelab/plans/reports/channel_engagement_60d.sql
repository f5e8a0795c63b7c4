-- channel_engagement_60d: delivered, opened and open rate per channel in the 60-day window
WITH stg_campaign_interactions AS (
    WITH stg_campaign_interactions AS (
        SELECT interaction_id, customer_id, campaign_id, lower(channel) AS channel,
               lower(interaction_type) AS interaction_type, interaction_ts
        FROM campaign_interactions
    )
    SELECT * FROM stg_campaign_interactions
),
counts AS (
    SELECT channel,
           count_if(interaction_type = 'delivered') AS delivered,
           count_if(interaction_type = 'opened') AS opened
    FROM stg_campaign_interactions
    WHERE interaction_ts >= ${as_of} - INTERVAL 60 DAY AND interaction_ts <= ${as_of}
    GROUP BY channel
)
SELECT channel, delivered, opened,
       CASE WHEN delivered = 0 THEN CAST(0.0 AS DOUBLE) ELSE CAST(opened AS DOUBLE) / delivered END AS open_rate
FROM counts
