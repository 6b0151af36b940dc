merchant_rows AS (SELECT DISTINCT * FROM merchants),
arm_rows AS (SELECT DISTINCT customer_id, is_target FROM assignments),
item_arrays AS (
    SELECT order_id, items FROM clean
    WHERE CASE WHEN json_valid(items) THEN json_type(items) END = 'ARRAY'
),
item_elements AS (
    SELECT order_id, json_extract(items, '$[' || pos || ']') AS element
    FROM item_arrays, range(CAST(json_array_length(items) AS BIGINT)) AS r(pos)
),
item_totals AS (
    SELECT order_id, sum(QUANTITY(element)) AS items_tt FROM item_elements GROUP BY order_id
),
enriched AS (
    SELECT c.customer_id, c.items, c.merchant_id, c.order_created_at, c.order_id, c.order_total_amount,
        s.customer_categorization, a.is_target, t.items_tt, m.price_range, c.week, c.instant_us
    FROM clean_weeks AS c
    LEFT JOIN segments AS s ON s.customer_id = c.customer_id AND s.week = c.week
    LEFT JOIN arm_rows AS a ON a.customer_id = c.customer_id
    LEFT JOIN item_totals AS t ON t.order_id = c.order_id
    LEFT JOIN merchant_rows AS m ON m.id = c.merchant_id
)
