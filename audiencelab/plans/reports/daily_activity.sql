-- daily_activity: events and distinct active customers per event date and type
WITH stg_product_events AS (
    WITH stg_product_events AS (
        SELECT event_id, customer_id, lower(event_type) AS event_type, event_ts, event_properties
        FROM product_events
    )
    SELECT * FROM stg_product_events
)
SELECT CAST(event_ts AS DATE) AS event_date, event_type, count(*) AS events, count(DISTINCT customer_id) AS customers
FROM stg_product_events
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
