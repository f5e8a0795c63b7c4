-- dq_unique: staged key values held by more than one row
WITH stg_customers AS (
    WITH stg_customers AS (
        SELECT customer_id, email, phone_number, signup_date,
               lower(subscription_plan) AS subscription_plan,
               lower(subscription_status) AS subscription_status,
               status_change_date
        FROM customers
    )
    SELECT * FROM stg_customers
),
stg_product_events AS (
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
SELECT 'stg_customers' AS table_name, customer_id AS value, count(*) AS n
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_product_events', event_id, count(*)
FROM stg_product_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_campaign_interactions', interaction_id, count(*)
FROM stg_campaign_interactions WHERE interaction_id IS NOT NULL GROUP BY interaction_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_consent_purpose_code', purpose_code, count(*)
FROM stg_consent_purpose_code WHERE purpose_code IS NOT NULL GROUP BY purpose_code HAVING count(*) > 1
