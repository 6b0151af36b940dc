-- Clean orders without a listed merchant, an arm, an instant, or an item total.
WITH
-- include: clean
,
-- include: enriched
, per_order AS (
    SELECT c.*,
        c.merchant_id IS NULL OR c.merchant_id NOT IN (SELECT id FROM merchants WHERE id IS NOT NULL) AS no_merchant,
        c.customer_id NOT IN (SELECT customer_id FROM assignments WHERE customer_id IS NOT NULL) AS no_arm,
        c.instant_us IS NULL AS no_segment,
        t.items_tt IS NULL AS no_items
    FROM clean_weeks AS c LEFT JOIN item_totals AS t ON t.order_id = c.order_id
)
SELECT count(*) AS n_orders, count(*) FILTER (WHERE no_merchant) AS no_merchant,
    count(*) FILTER (WHERE no_arm) AS no_arm, count(*) FILTER (WHERE no_segment) AS no_segment,
    count(*) FILTER (WHERE no_items) AS no_items
FROM per_order
