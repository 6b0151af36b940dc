-- Each clean order with its item total; the NULL order id matches nothing.
WITH
-- include: clean
, arrays AS (
    SELECT order_id, items FROM clean
    WHERE CASE WHEN json_valid(items) THEN json_type(items) END = 'ARRAY'
), elements AS (
    SELECT order_id, json_extract(items, '$[' || pos || ']') AS element
    FROM arrays, range(CASE WHEN json_valid(items) AND json_type(items) = 'ARRAY' THEN CAST(json_array_length(items) AS BIGINT) ELSE 0 END) AS r(pos)
), totals AS (
    SELECT order_id, sum(QUANTITY(element)) AS items_tt FROM elements GROUP BY order_id
)
SELECT c.order_id, t.items_tt FROM clean AS c LEFT JOIN totals AS t ON c.order_id = t.order_id
