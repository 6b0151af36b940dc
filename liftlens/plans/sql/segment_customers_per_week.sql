-- Customers per lifecycle segment and week.
WITH
-- include: clean
SELECT week, customer_categorization, CAST(count(*) AS BIGINT) AS n_customers
FROM segments
GROUP BY week, customer_categorization
