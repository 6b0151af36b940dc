-- Distinct rows of the restaurant export.
SELECT DISTINCT id, created_at, enabled, price_range, average_ticket, takeout_time, delivery_time,
    minimum_order_value, merchant_zip_code, merchant_city, merchant_state, merchant_country
FROM merchants
