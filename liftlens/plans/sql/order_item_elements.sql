-- One row per top-level element of each clean order's items array.
WITH
-- include: clean
, arrays AS (
    SELECT order_id, items FROM clean
    WHERE CASE WHEN json_valid(items) THEN json_type(items) END = 'ARRAY'
), elements AS (
    SELECT order_id, CAST(pos AS INTEGER) AS position, json_extract(items, '$[' || pos || ']') AS element
    FROM arrays, range(CASE WHEN json_valid(items) AND json_type(items) = 'ARRAY' THEN CAST(json_array_length(items) AS BIGINT) ELSE 0 END) AS r(pos)
)
SELECT order_id, position, QUANTITY(element) AS quantity FROM elements
