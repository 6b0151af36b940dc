-- Distinct orders per segment, arm and integer price band of the enriched orders.
WITH
-- include: clean
,
-- include: enriched
,
-- include: metrics
SELECT customer_categorization, is_target, band, count(DISTINCT order_id) AS n_orders
FROM banded
GROUP BY customer_categorization, is_target, band
