-- Customers listed with several labels or with a label other than target or control.
SELECT customer_id,
    coalesce(list_sort(list(DISTINCT is_target) FILTER (WHERE is_target IS NOT NULL)), []) AS labels,
    bool_or(is_target IS NULL) AS has_null
FROM assignments
GROUP BY customer_id
HAVING count(*) >= 2 OR bool_or(is_target IS NULL OR is_target NOT IN ('target', 'control'))
