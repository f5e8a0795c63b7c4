-- campaign_reactivation: looks up the event before and the event after every delivery
WITH deliveries AS (
    SELECT DISTINCT campaign_id, customer_id, interaction_ts AS t
    FROM campaign_interactions
    WHERE lower(interaction_type) = 'delivered' AND campaign_id IS NOT NULL AND customer_id IS NOT NULL AND interaction_ts IS NOT NULL
),
looked_up AS (
    SELECT campaign_id, d.customer_id, t,
           max(CASE WHEN event_ts < t THEN event_ts END) AS before,
           coalesce(bool_or(event_ts >= t AND event_ts <= t + INTERVAL 7 DAY), FALSE) AS back
    FROM deliveries d JOIN product_events e ON e.customer_id = d.customer_id
    GROUP BY ALL
)
SELECT campaign_id,
       count(DISTINCT customer_id) AS dormant_customers,
       count(DISTINCT CASE WHEN back THEN customer_id END) AS returned_customers,
       count(DISTINCT CASE WHEN back THEN customer_id END) / count(DISTINCT customer_id) AS return_rate
FROM looked_up
WHERE date_diff('day', CAST(before AS DATE), CAST(t AS DATE)) BETWEEN 30 AND 60
GROUP BY campaign_id
