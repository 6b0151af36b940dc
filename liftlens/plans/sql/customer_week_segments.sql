-- Lifecycle label of every customer week with orders.
WITH
-- include: clean
SELECT week, customer_id, CAST(orders_by_week AS BIGINT) AS orders_by_week,
    CAST(orders_last_week AS BIGINT) AS orders_last_week, previous_order, week_diff, customer_categorization
FROM segments
