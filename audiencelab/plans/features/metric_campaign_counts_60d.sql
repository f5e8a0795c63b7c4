-- metric_campaign_counts_60d: delivered and opened rows in the 60-day window
WITH stg_campaign_interactions AS (
    SELECT interaction_id, customer_id, campaign_id, lower(channel) AS channel,
           lower(interaction_type) AS interaction_type, interaction_ts
    FROM campaign_interactions
),
campaign_counts AS (
    SELECT customer_id,
           count_if(interaction_type = 'delivered' AND interaction_ts >= ${as_of} - INTERVAL 60 DAY AND interaction_ts <= ${as_of}) AS total_delivered_last_60_days,
           count_if(interaction_type = 'opened' AND interaction_ts >= ${as_of} - INTERVAL 60 DAY AND interaction_ts <= ${as_of}) AS total_opened_last_60_days
    FROM stg_campaign_interactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT * FROM campaign_counts
