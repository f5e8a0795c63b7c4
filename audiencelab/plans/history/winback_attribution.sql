-- winback_attribution: every return with every delivery in the 30 days before
WITH returned AS (
    SELECT DISTINCT a.customer_id, a.valid_from AS d
    FROM customer_status_history a JOIN customer_status_history c ON c.customer_id = a.customer_id AND c.valid_to = a.valid_from
    WHERE lower(a.status) = 'active' AND lower(c.status) = 'churned' AND a.valid_from BETWEEN DATE '2025-02-01' AND DATE '2025-07-14'
),
touched AS (
    SELECT r.customer_id, d, campaign_id, max(interaction_ts) AS latest
    FROM returned r JOIN campaign_interactions i ON i.customer_id = r.customer_id AND interaction_ts >= d - INTERVAL 30 DAY AND interaction_ts < d
    WHERE lower(interaction_type) = 'delivered' AND campaign_id IS NOT NULL
    GROUP BY ALL
),
shared AS (
    SELECT campaign_id, 1 / count(*) OVER (PARTITION BY customer_id, d) AS part,
           row_number() OVER (PARTITION BY customer_id, d ORDER BY latest DESC, campaign_id) = 1 AS is_last
    FROM touched
)
SELECT campaign_id, count(*) AS returns, sum(part) AS shared_returns, count_if(is_last) AS last_touch_returns FROM shared GROUP BY campaign_id
UNION ALL
SELECT NULL, count(*), count(*), count(*) FROM returned r
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.customer_id = r.customer_id AND t.d = r.d)
HAVING count(*) > 0
