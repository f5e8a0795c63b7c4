-- stg_consent_purposes: the purpose lookup projected unchanged
WITH stg_consent_purpose_code AS (
    SELECT purpose_code, name, legal_ground FROM consent_purpose_code
)
SELECT * FROM stg_consent_purpose_code
