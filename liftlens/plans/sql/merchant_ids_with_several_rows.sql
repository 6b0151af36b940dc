-- Restaurant ids listed with two or more distinct rows.
WITH merchant_rows AS (SELECT DISTINCT * FROM merchants)
SELECT id, CAST(count(*) AS BIGINT) AS n_rows,
    coalesce(list_sort(list_distinct(list(price_range) FILTER (WHERE price_range IS NOT NULL))), []::VARCHAR[]) AS price_ranges,
    bool_or(price_range IS NULL) AS has_null_price_range
FROM merchant_rows
GROUP BY id
HAVING count(*) >= 2
