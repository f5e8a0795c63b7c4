-- stg_consent_padded: staged rows, one per raw row
WITH stg_consent_padded AS (
    SELECT 'CUST_' || CASE WHEN length(trim(customer_id)) < 6 THEN lpad(trim(customer_id), 6, '0')
                           ELSE trim(customer_id) END AS customer_id,
           purpose_code, consent_ts
    FROM consent_registry
)
SELECT * FROM stg_consent_padded
