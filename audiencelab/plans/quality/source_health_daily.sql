-- source_health_daily: every source and date looked up by itself
WITH stamps AS (
    SELECT 'product_events' AS source, event_ts AS ts FROM product_events
    UNION ALL SELECT 'campaign_interactions', interaction_ts FROM campaign_interactions
    UNION ALL SELECT 'consent_registry', consent_ts FROM consent_registry
),
days AS (
    SELECT source, CAST(unnest(generate_series(DATE '2025-02-01', DATE '2025-07-14', INTERVAL 1 DAY)) AS DATE) AS d
    FROM (SELECT DISTINCT source FROM stamps)
),
counts AS (
    SELECT source, d, count_if(CAST(ts AS DATE) = d) AS row_count,
           [count_if(CAST(ts AS DATE) = d - 7), count_if(CAST(ts AS DATE) = d - 14), count_if(CAST(ts AS DATE) = d - 21), count_if(CAST(ts AS DATE) = d - 28)] AS earlier,
           max(ts) AS newest
    FROM days LEFT JOIN stamps USING (source) WHERE ts < d + INTERVAL 1 DAY
    GROUP BY source, d
),
aged AS (
    SELECT days.source, days.d, coalesce(row_count, 0) AS row_count, coalesce(list_median(earlier), 0) AS usual_rows,
           CAST(floor(epoch(days.d + INTERVAL 1 DAY - newest)) AS BIGINT) AS age
    FROM days LEFT JOIN counts USING (source, d)
)
SELECT source, d AS source_date, row_count, usual_rows, age AS age_seconds,
       CASE WHEN age <= 86400 THEN 'pass' WHEN age <= 172800 THEN 'warn' ELSE 'error' END AS status,
       row_count < 0.5 * usual_rows AS low_volume
FROM aged
