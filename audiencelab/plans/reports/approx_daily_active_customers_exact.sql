-- approx_daily_active_customers_exact: exact distinct active customers per event date
SELECT CAST(event_ts AS DATE) AS event_date, CAST(count(DISTINCT customer_id) AS DOUBLE) AS active_customers
FROM product_events
WHERE event_ts IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1
