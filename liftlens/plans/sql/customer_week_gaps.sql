-- Previous active week, its order count and the gap in weeks.
WITH
-- include: clean
SELECT week, customer_id, CAST(orders_by_week AS BIGINT) AS orders_by_week,
    CAST(orders_last_week AS BIGINT) AS orders_last_week, previous_order, week_diff
FROM segments
