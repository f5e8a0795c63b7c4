-- segment_membership_daily: every date worked out by itself from the raw tables
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-07-14', INTERVAL 1 DAY)) AS DATE) AS d
),
ids AS (
    SELECT customer_id,
           coalesce(bool_or(lower(subscription_plan) = 'premium'), FALSE) AS premium,
           coalesce(bool_or(lower(subscription_plan) IN ('basic', 'standard')), FALSE) AS upgradable
    FROM customers
    GROUP BY customer_id
),
held AS (
    SELECT d, customer_id, lower(status) AS status, valid_from
    FROM days JOIN customer_status_history ON valid_from <= d AND (valid_to IS NULL OR valid_to > d)
    QUALIFY row_number() OVER (PARTITION BY d, customer_id ORDER BY valid_from DESC, lower(status)) = 1
),
grants AS (
    SELECT DISTINCT 'CUST_' || trim(customer_id) AS customer_id, purpose_code, consent_ts
    FROM consent_registry WHERE purpose_code IN (SELECT purpose_code FROM consent_purpose_code)
),
consenting AS (
    SELECT DISTINCT d, g.customer_id
    FROM days JOIN grants g ON g.consent_ts <= d
    WHERE NOT EXISTS (
        SELECT 1 FROM consent_revocations r
        WHERE 'CUST_' || trim(r.customer_id) = g.customer_id AND r.purpose_code = g.purpose_code
          AND r.revoked_ts <= d AND r.revoked_ts >= g.consent_ts
    )
),
activity AS (
    SELECT d, customer_id,
           count_if(lower(event_type) = 'login' AND event_ts >= d - INTERVAL 30 DAY) AS logins_30,
           count_if(lower(event_type) = 'login' AND event_ts >= d - INTERVAL 14 DAY) AS logins_14,
           count_if(lower(event_type) = 'support_ticket' AND event_ts >= d - INTERVAL 90 DAY) AS tickets_90,
           count(DISTINCT CASE WHEN event_ts >= d - INTERVAL 14 DAY THEN CAST(event_ts AS DATE) END) AS recent_days,
           count(DISTINCT CASE WHEN event_ts >= d - INTERVAL 28 DAY AND event_ts < d - INTERVAL 14 DAY THEN CAST(event_ts AS DATE) END) AS prior_days,
           date_diff('day', CAST(max(event_ts) AS DATE), d) AS idle_days
    FROM days JOIN product_events ON event_ts <= d
    GROUP BY d, customer_id
),
sends AS (
    SELECT d, customer_id,
           count_if(lower(interaction_type) = 'opened') / nullif(count_if(lower(interaction_type) = 'delivered'), 0) AS rate
    FROM days JOIN campaign_interactions ON interaction_ts <= d AND interaction_ts >= d - INTERVAL 60 DAY
    GROUP BY d, customer_id
),
judged AS (
    SELECT ids.customer_id, held.d AS membership_date,
           status = 'active' AND c.customer_id IS NOT NULL AS is_eligible,
           status = 'active' AND premium AND coalesce(logins_14, 0) >= 5 AND coalesce(rate, 0) > 0.3 AS is_high_value_engaged,
           status = 'active' AND coalesce(idle_days BETWEEN 30 AND 60, FALSE) AS is_at_risk_dormant,
           status = 'active' AND upgradable AND coalesce(logins_30, 0) >= 10 AND coalesce(tickets_90, 0) = 0 AS is_upgrade_candidate,
           status = 'churned' AND valid_from >= held.d - INTERVAL 90 DAY AND coalesce(rate, 0) > 0.2
               AND c.customer_id IS NOT NULL AS is_winback_target,
           status = 'active' AND coalesce(prior_days, 0) > 0 AND coalesce(recent_days, 0) < 0.5 * prior_days AS is_engagement_declining
    FROM ids JOIN held USING (customer_id)
    LEFT JOIN consenting c ON c.customer_id = ids.customer_id AND c.d = held.d
    LEFT JOIN activity a ON a.customer_id = ids.customer_id AND a.d = held.d
    LEFT JOIN sends s ON s.customer_id = ids.customer_id AND s.d = held.d
)
SELECT * FROM judged WHERE is_eligible OR is_winback_target
