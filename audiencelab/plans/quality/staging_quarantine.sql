-- staging_quarantine: every failing staged row with its reasons, by 1-based position in its raw table
WITH customers_n AS (
    SELECT *, row_number() OVER () AS rn FROM (SELECT customer_id FROM customers)
),
events_n AS (
    SELECT event_id, customer_id, lower(event_type) AS event_type, row_number() OVER () AS rn FROM product_events
),
interactions_n AS (
    SELECT interaction_id, customer_id, lower(channel) AS channel, lower(interaction_type) AS interaction_type,
           row_number() OVER () AS rn
    FROM campaign_interactions
),
consent_n AS (
    SELECT 'CUST_' || trim(customer_id) AS customer_id, purpose_code, row_number() OVER () AS rn FROM consent_registry
),
known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
codes AS (SELECT DISTINCT purpose_code FROM consent_purpose_code WHERE purpose_code IS NOT NULL),
dup_c AS (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
dup_e AS (SELECT event_id FROM product_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
dup_i AS (SELECT interaction_id FROM campaign_interactions WHERE interaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT 'stg_customers' AS table_name, rn AS row_number, 'null_key' AS reason FROM customers_n WHERE customer_id IS NULL
UNION ALL SELECT 'stg_customers', rn, 'duplicate_key' FROM customers_n WHERE customer_id IN (SELECT customer_id FROM dup_c)
UNION ALL SELECT 'stg_product_events', rn, 'null_key' FROM events_n WHERE event_id IS NULL OR customer_id IS NULL
UNION ALL SELECT 'stg_product_events', rn, 'duplicate_key' FROM events_n WHERE event_id IN (SELECT event_id FROM dup_e)
UNION ALL SELECT 'stg_product_events', rn, 'bad_value' FROM events_n
    WHERE event_type IS NOT NULL AND event_type NOT IN ('login', 'stream_start', 'feature_use', 'support_ticket')
UNION ALL SELECT 'stg_product_events', rn, 'orphan' FROM events_n
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM known)
UNION ALL SELECT 'stg_campaign_interactions', rn, 'null_key' FROM interactions_n
    WHERE interaction_id IS NULL OR customer_id IS NULL
UNION ALL SELECT 'stg_campaign_interactions', rn, 'duplicate_key' FROM interactions_n
    WHERE interaction_id IN (SELECT interaction_id FROM dup_i)
UNION ALL SELECT 'stg_campaign_interactions', rn, 'bad_value' FROM interactions_n
    WHERE (channel IS NOT NULL AND channel NOT IN ('email', 'push', 'sms', 'paid_social'))
       OR (interaction_type IS NOT NULL AND interaction_type NOT IN ('sent', 'delivered', 'opened', 'clicked', 'unsubscribed'))
UNION ALL SELECT 'stg_campaign_interactions', rn, 'orphan' FROM interactions_n
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM known)
UNION ALL SELECT 'stg_consent_registry', rn, 'null_key' FROM consent_n WHERE customer_id IS NULL OR purpose_code IS NULL
UNION ALL SELECT 'stg_consent_registry', rn, 'orphan' FROM consent_n
    WHERE (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM known))
       OR (purpose_code IS NOT NULL AND purpose_code NOT IN (SELECT purpose_code FROM codes))
