-- stg_customers: staged rows, one per raw row
WITH stg_customers AS (
    SELECT customer_id, email, phone_number, signup_date,
           lower(subscription_plan) AS subscription_plan,
           lower(subscription_status) AS subscription_status,
           status_change_date
    FROM customers
)
SELECT * FROM stg_customers
