-- consent_by_legal_ground: distinct consenting and known customers per lookup purpose
WITH stg_consent_registry AS (
    WITH stg_consent_registry AS (
        SELECT 'CUST_' || trim(customer_id) AS customer_id, purpose_code, consent_ts
        FROM consent_registry
    )
    SELECT * FROM stg_consent_registry
),
stg_customers AS (
    WITH stg_customers AS (
        SELECT customer_id, email, phone_number, signup_date,
               lower(subscription_plan) AS subscription_plan,
               lower(subscription_status) AS subscription_status,
               status_change_date
        FROM customers
    )
    SELECT * FROM stg_customers
),
stg_consent_purpose_code AS (
    WITH stg_consent_purpose_code AS (
        SELECT purpose_code, name, legal_ground FROM consent_purpose_code
    )
    SELECT * FROM stg_consent_purpose_code
),
pairs AS (
    SELECT DISTINCT purpose_code, customer_id FROM stg_consent_registry
    WHERE customer_id IS NOT NULL AND purpose_code IS NOT NULL
)
SELECT p.purpose_code, p.name, p.legal_ground,
       count(pr.customer_id) AS consenting,
       count_if(pr.customer_id IN (SELECT customer_id FROM stg_customers)) AS known
FROM stg_consent_purpose_code p
LEFT JOIN pairs pr ON pr.purpose_code = p.purpose_code
GROUP BY 1, 2, 3
