-- consent_orphans_by_padding: consent ids matching no customer, and whether padding would match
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
raw_ids AS (
    SELECT customer_id AS raw_id, count(*) AS n FROM consent_registry
    WHERE customer_id IS NOT NULL GROUP BY customer_id
),
ids AS (
    SELECT raw_id,
           'CUST_' || trim(raw_id) AS staged_id,
           'CUST_' || CASE WHEN length(trim(raw_id)) < 6 THEN lpad(trim(raw_id), 6, '0') ELSE trim(raw_id) END AS padded_id,
           n
    FROM raw_ids
)
SELECT raw_id, staged_id, padded_id,
       padded_id IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL) AS matches_when_padded,
       n
FROM ids
WHERE staged_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
