-- consent_any_purpose: ids with a grant for a purpose known to the lookup
WITH stg_consent_registry AS (
    SELECT 'CUST_' || trim(customer_id) AS customer_id, purpose_code, consent_ts
    FROM consent_registry
),
stg_consent_purpose_code AS (
    SELECT purpose_code, name, legal_ground FROM consent_purpose_code
)
SELECT DISTINCT r.customer_id
FROM stg_consent_registry r
JOIN stg_consent_purpose_code p ON r.purpose_code = p.purpose_code
WHERE r.customer_id IS NOT NULL
