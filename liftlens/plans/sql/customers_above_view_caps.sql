-- Customers of the new (cap 100) and active (cap 500) views per arm, those above the
-- cap, and the largest GMV per user.
WITH
-- include: clean
,
-- include: enriched
,
-- include: metrics
, capped AS (
    SELECT *, CASE customer_categorization WHEN 'new' THEN 100.0 WHEN 'active' THEN 500.0 END AS cap
    FROM metrics
    WHERE is_target IN ('target', 'control') AND gmv_per_user IS NOT NULL
)
SELECT customer_categorization, is_target, CAST(cap AS DOUBLE) AS cap, count(*) AS n_customers,
    count(*) FILTER (WHERE gmv_per_user > cap) AS n_above, max(gmv_per_user) AS max_gmv
FROM capped
WHERE cap IS NOT NULL
GROUP BY customer_categorization, is_target, cap
