-- consent_breach_audit: looks up grants and withdrawals for every message
WITH purpose_of (channel, purpose) AS (VALUES ('email', 'PP_011'), ('push', 'PP_012'), ('sms', 'PP_013'), ('paid_social', 'PP_014')),
plain AS (
    SELECT interaction_id, customer_id, campaign_id, lower(trim(channel)) AS channel, lower(trim(interaction_type)) AS kind, interaction_ts AS t
    FROM campaign_interactions WHERE customer_id IS NOT NULL AND interaction_ts IS NOT NULL
),
messages AS (SELECT DISTINCT interaction_id, customer_id, campaign_id, channel, purpose, t FROM plain JOIN purpose_of USING (channel) WHERE kind = 'sent'),
granted AS (
    SELECT m.*, (
        SELECT max(consent_ts) FROM consent_registry g
        WHERE 'CUST_' || CASE WHEN length(trim(g.customer_id)) < 6 THEN lpad(trim(g.customer_id), 6, '0') ELSE trim(g.customer_id) END = m.customer_id
          AND g.purpose_code = m.purpose AND consent_ts <= m.t
    ) AS granted_ts
    FROM messages m
),
withdrawals AS (
    SELECT 'CUST_' || CASE WHEN length(trim(customer_id)) < 6 THEN lpad(trim(customer_id), 6, '0') ELSE trim(customer_id) END AS customer_id,
           channel, revoked_ts AS ts, 'revoked' AS kind
    FROM consent_revocations JOIN purpose_of ON upper(trim(purpose_code)) = purpose
    UNION SELECT customer_id, channel, t, kind FROM plain WHERE kind = 'unsubscribed'
),
judged AS (
    SELECT interaction_id, g.customer_id, campaign_id, g.channel, t AS sent_ts, granted_ts,
           CASE WHEN granted_ts IS NULL THEN 'no_consent' ELSE w.kind END AS reason
    FROM granted g LEFT JOIN withdrawals w ON w.customer_id = g.customer_id AND w.channel = g.channel AND w.ts BETWEEN granted_ts AND t
    QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY w.ts DESC NULLS LAST, w.kind) = 1
)
SELECT * FROM judged WHERE reason IS NOT NULL
