-- One profile row per ordering customer.
WITH
-- include: clean
, profile AS (
    SELECT customer_id, min(week) AS first_week, max(week) AS last_week,
        CAST(count(week) AS BIGINT) AS active_weeks,
        list_sort(list_distinct(list(customer_categorization))) AS segments
    FROM segments GROUP BY customer_id
), totals AS (
    SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders, sum(order_total_amount) AS gmv
    FROM clean GROUP BY customer_id
)
SELECT p.customer_id, p.first_week, p.last_week, p.active_weeks, t.n_orders, t.gmv, p.segments
FROM profile AS p JOIN totals AS t USING (customer_id)
