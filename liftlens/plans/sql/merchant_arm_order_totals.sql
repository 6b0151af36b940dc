-- Distinct orders and customers and summed amounts per merchant and arm.
WITH
-- include: clean
,
-- include: enriched
SELECT merchant_id, is_target, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT customer_id) AS n_customers, sum(order_total_amount) AS gmv
FROM enriched
GROUP BY merchant_id, is_target
