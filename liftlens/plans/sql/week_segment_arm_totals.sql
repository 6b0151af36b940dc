-- Distinct orders and customers, summed amounts and items per order week, segment and arm.
WITH
-- include: clean
,
-- include: enriched
SELECT week, customer_categorization, is_target, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT customer_id) AS n_customers, sum(order_total_amount) AS gmv, sum(items_tt) AS items
FROM enriched
GROUP BY week, customer_categorization, is_target
