-- Each clean order with every arm listed for its customer, or a NULL arm.
-- Reads the customer-to-arm rows from a view named assignments.
WITH
-- include: clean
, arm_rows AS (SELECT DISTINCT customer_id, is_target FROM assignments)
SELECT c.order_id, c.customer_id, a.is_target
FROM clean AS c LEFT JOIN arm_rows AS a ON a.customer_id = c.customer_id
