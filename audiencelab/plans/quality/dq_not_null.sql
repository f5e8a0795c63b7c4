-- dq_not_null: NULL counts of the required staged columns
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
stg_consent_registry AS (
    WITH stg_consent_registry AS (
        SELECT 'CUST_' || trim(customer_id) AS customer_id, purpose_code, consent_ts
        FROM consent_registry
    )
    SELECT * FROM stg_consent_registry
),
stg_consent_purpose_code AS (
    WITH stg_consent_purpose_code AS (
        SELECT purpose_code, name, legal_ground FROM consent_purpose_code
    )
    SELECT * FROM stg_consent_purpose_code
)
SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, count_if(customer_id IS NULL) AS failures FROM stg_customers
UNION ALL SELECT 'stg_product_events', 'event_id', count_if(event_id IS NULL) FROM stg_product_events
UNION ALL SELECT 'stg_product_events', 'customer_id', count_if(customer_id IS NULL) FROM stg_product_events
UNION ALL SELECT 'stg_campaign_interactions', 'interaction_id', count_if(interaction_id IS NULL) FROM stg_campaign_interactions
UNION ALL SELECT 'stg_campaign_interactions', 'customer_id', count_if(customer_id IS NULL) FROM stg_campaign_interactions
UNION ALL SELECT 'stg_consent_registry', 'customer_id', count_if(customer_id IS NULL) FROM stg_consent_registry
UNION ALL SELECT 'stg_consent_registry', 'purpose_code', count_if(purpose_code IS NULL) FROM stg_consent_registry
UNION ALL SELECT 'stg_consent_purpose_code', 'purpose_code', count_if(purpose_code IS NULL) FROM stg_consent_purpose_code
