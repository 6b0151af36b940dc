-- Distinct orders per customer and week.
WITH
-- include: clean
SELECT week, customer_id, CAST(orders_by_week AS BIGINT) AS orders_by_week FROM activity
