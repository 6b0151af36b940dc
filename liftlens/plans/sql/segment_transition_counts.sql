-- Label pairs between consecutive active weeks of a customer.
WITH
-- include: clean
, pairs AS (
    SELECT lag(customer_categorization) OVER w AS from_segment, customer_categorization AS to_segment,
        row_number() OVER w AS rn
    FROM segments
    WINDOW w AS (PARTITION BY customer_id ORDER BY week ASC NULLS FIRST)
)
SELECT from_segment, to_segment, CAST(count(*) AS BIGINT) AS n FROM pairs WHERE rn > 1 GROUP BY ALL
