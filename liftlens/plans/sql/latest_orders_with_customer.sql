-- Latest version of each order among rows with a customer.
WITH
-- include: clean
SELECT customer_id, items, merchant_id, order_created_at, order_id, order_total_amount FROM clean
