-- Raw order rows failing a check, with the first failing check.
SELECT * FROM (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'missing_customer'
        WHEN order_id IS NULL THEN 'missing_order_id'
        WHEN INSTANT_US(order_created_at) IS NULL THEN 'bad_timestamp'
    END AS reason
    FROM order_log
) AS checked
WHERE reason IS NOT NULL
