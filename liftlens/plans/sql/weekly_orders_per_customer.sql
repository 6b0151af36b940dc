-- Distinct orders over distinct customers per week, rounded half up to one decimal in integers.
WITH
-- include: clean
, per_week AS (
    SELECT week, CAST(count(DISTINCT order_id) AS BIGINT) AS a, CAST(count(DISTINCT customer_id) AS BIGINT) AS b
    FROM clean_weeks
    GROUP BY week
)
SELECT week, CASE WHEN b > 0 THEN CAST((20 * a + b) // (2 * b) AS DOUBLE) / 10 END AS freq FROM per_week
