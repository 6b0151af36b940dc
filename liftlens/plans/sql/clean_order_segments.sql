-- Each clean order with its week and the customer's segment in that week.
WITH
-- include: clean
SELECT c.order_id, c.customer_id, c.week, s.customer_categorization
FROM clean_weeks AS c
LEFT JOIN segments AS s ON s.customer_id = c.customer_id AND s.week = c.week
