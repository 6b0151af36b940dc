-- Distinct rows of the customer export.
SELECT DISTINCT customer_id, language, created_at, active, customer_name, customer_phone_area, customer_phone_number
FROM consumers
