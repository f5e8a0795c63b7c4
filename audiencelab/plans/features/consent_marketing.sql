-- consent_marketing: padded ids with a marketing grant
WITH stg_consent_padded AS (
    SELECT 'CUST_' || CASE WHEN length(trim(customer_id)) < 6 THEN lpad(trim(customer_id), 6, '0')
                           ELSE trim(customer_id) END AS customer_id,
           purpose_code, consent_ts
    FROM consent_registry
)
SELECT DISTINCT customer_id
FROM stg_consent_padded
WHERE customer_id IS NOT NULL AND purpose_code IN ('PP_011', 'PP_012', 'PP_013', 'PP_014')
