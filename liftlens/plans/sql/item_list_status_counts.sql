-- Clean orders per item-list status: null, not_array, empty, no_quantity or ok.
WITH
-- include: clean
, typed AS (
    SELECT row_number() OVER () AS rid, items,
        CASE
            WHEN items IS NULL THEN 'null'
            WHEN (CASE WHEN json_valid(items) THEN json_type(items) END) IS DISTINCT FROM 'ARRAY' THEN 'not_array'
            WHEN json_array_length(items) = 0 THEN 'empty'
        END AS early
    FROM clean
), usable AS (
    SELECT rid, count(QUANTITY(element)) AS n_usable
    FROM (
        SELECT rid, json_extract(items, '$[' || pos || ']') AS element
        FROM typed, range(CASE WHEN early IS NULL THEN CAST(json_array_length(items) AS BIGINT) ELSE 0 END) AS r(pos)
    ) AS e
    GROUP BY rid
)
SELECT coalesce(t.early, CASE WHEN coalesce(u.n_usable, 0) = 0 THEN 'no_quantity' ELSE 'ok' END) AS status,
    CAST(count(*) AS BIGINT) AS n_orders
FROM typed AS t LEFT JOIN usable AS u USING (rid)
GROUP BY 1
