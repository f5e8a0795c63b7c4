-- stg_consent_registry: staged rows, one per raw row
WITH stg_consent_registry AS (
    SELECT 'CUST_' || trim(customer_id) AS customer_id, purpose_code, consent_ts
    FROM consent_registry
)
SELECT * FROM stg_consent_registry
