-- Latest row of each order id, whatever its customer; all 13 columns.
SELECT order_id, customer_id, merchant_id, order_created_at, order_total_amount, items, origin_platform,
    order_scheduled, order_scheduled_date, delivery_address_city, delivery_address_state,
    delivery_address_zip_code, merchant_timezone
FROM (SELECT *, INSTANT_US(order_created_at) AS instant_us FROM order_log) AS versions
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY instant_us DESC NULLS LAST, customer_id DESC NULLS LAST, merchant_id DESC NULLS LAST,
        order_created_at DESC NULLS LAST, order_total_amount DESC NULLS LAST, items DESC NULLS LAST,
        origin_platform DESC NULLS LAST, order_scheduled DESC NULLS LAST, order_scheduled_date DESC NULLS LAST,
        delivery_address_city DESC NULLS LAST, delivery_address_state DESC NULLS LAST,
        delivery_address_zip_code DESC NULLS LAST, merchant_timezone DESC NULLS LAST
) = 1
