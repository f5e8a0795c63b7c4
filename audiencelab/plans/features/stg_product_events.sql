-- stg_product_events: staged rows, one per raw row
WITH stg_product_events AS (
    SELECT event_id, customer_id, lower(event_type) AS event_type, event_ts, event_properties
    FROM product_events
)
SELECT * FROM stg_product_events
