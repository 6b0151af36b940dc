-- Per assignment label: customers, customers with clean orders, and their clean orders.
WITH
-- include: clean
, per_customer AS (SELECT customer_id, count(*) AS n FROM clean GROUP BY customer_id),
labels AS (SELECT DISTINCT customer_id, is_target FROM assignments)
SELECT l.is_target, count(DISTINCT l.customer_id) AS n_assigned,
    count(DISTINCT CASE WHEN p.n > 0 THEN l.customer_id END) AS n_ordering,
    CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_orders
FROM labels AS l LEFT JOIN per_customer AS p ON p.customer_id = l.customer_id
GROUP BY l.is_target
