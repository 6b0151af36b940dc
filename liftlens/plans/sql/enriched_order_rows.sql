-- Each clean order with its segment in the order week, every arm listed for its customer,
-- its item total and the price band of every distinct row of its merchant. Reads the
-- customer-to-arm rows from a view named assignments.
WITH
-- include: clean
,
-- include: enriched
SELECT customer_id, items, merchant_id, order_created_at, order_id, order_total_amount,
    customer_categorization, is_target, items_tt, price_range
FROM enriched
