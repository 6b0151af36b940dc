-- Customers without an order in the latest week, with the churn label of a return.
WITH
-- include: clean
, last AS (SELECT max(week) AS last_week FROM activity),
per_customer AS (
    SELECT customer_id, max(week) AS last_active_week FROM activity WHERE week IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, last_active_week,
    CAST(date_diff('day', last_active_week, last_week) / 7 AS BIGINT) AS weeks_since,
    CASE
        WHEN date_diff('day', last_active_week, last_week) / 7 + 1 = 2 THEN 'early churn'
        WHEN date_diff('day', last_active_week, last_week) / 7 + 1 = 3 THEN 'middle churn'
        ELSE 'late/lost churn'
    END AS segment_on_return
FROM per_customer, last
WHERE last_active_week < last_week
