-- duplicate_source_rows: exact repeated rows and repeated keys per raw source
SELECT 'customers' AS table_name,
       (SELECT count(*) FROM customers) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, email, phone_number, signup_date, subscription_plan, subscription_status, status_change_date FROM customers)) AS distinct_rows,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, email, phone_number, signup_date, subscription_plan, subscription_status, status_change_date FROM customers)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT customer_id, email, phone_number, signup_date, subscription_plan, subscription_status, status_change_date FROM customers) WHERE customer_id IS NOT NULL
                              GROUP BY customer_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'product_events' AS table_name,
       (SELECT count(*) FROM product_events) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT event_id, customer_id, event_type, event_ts, event_properties FROM product_events)) AS distinct_rows,
       (SELECT count(*) FROM product_events) - (SELECT count(*) FROM (SELECT DISTINCT event_id, customer_id, event_type, event_ts, event_properties FROM product_events)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT event_id FROM product_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT event_id FROM (SELECT DISTINCT event_id, customer_id, event_type, event_ts, event_properties FROM product_events) WHERE event_id IS NOT NULL
                              GROUP BY event_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'campaign_interactions' AS table_name,
       (SELECT count(*) FROM campaign_interactions) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT interaction_id, customer_id, campaign_id, channel, interaction_type, interaction_ts FROM campaign_interactions)) AS distinct_rows,
       (SELECT count(*) FROM campaign_interactions) - (SELECT count(*) FROM (SELECT DISTINCT interaction_id, customer_id, campaign_id, channel, interaction_type, interaction_ts FROM campaign_interactions)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT interaction_id FROM campaign_interactions WHERE interaction_id IS NOT NULL GROUP BY interaction_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT interaction_id FROM (SELECT DISTINCT interaction_id, customer_id, campaign_id, channel, interaction_type, interaction_ts FROM campaign_interactions) WHERE interaction_id IS NOT NULL
                              GROUP BY interaction_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'consent_registry' AS table_name,
       (SELECT count(*) FROM consent_registry) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, purpose_code, consent_ts FROM consent_registry)) AS distinct_rows,
       (SELECT count(*) FROM consent_registry) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, purpose_code, consent_ts FROM consent_registry)) AS repeated_rows,
       CAST(NULL AS BIGINT) AS repeated_keys,
       CAST(NULL AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'consent_purpose_code' AS table_name,
       (SELECT count(*) FROM consent_purpose_code) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT name, purpose_code, legal_ground FROM consent_purpose_code)) AS distinct_rows,
       (SELECT count(*) FROM consent_purpose_code) - (SELECT count(*) FROM (SELECT DISTINCT name, purpose_code, legal_ground FROM consent_purpose_code)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT name FROM consent_purpose_code WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT name FROM (SELECT DISTINCT name, purpose_code, legal_ground FROM consent_purpose_code) WHERE name IS NOT NULL
                              GROUP BY name HAVING count(*) > 1)) AS conflicting_keys
