-- Distinct order-log rows occurring more than once, with their number of copies.
SELECT order_id, customer_id, merchant_id, order_created_at, order_total_amount, items, origin_platform,
    order_scheduled, order_scheduled_date, delivery_address_city, delivery_address_state,
    delivery_address_zip_code, merchant_timezone, CAST(count(*) AS BIGINT) AS copies
FROM order_log
GROUP BY ALL
HAVING count(*) > 1
