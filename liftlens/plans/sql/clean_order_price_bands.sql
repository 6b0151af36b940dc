-- Each clean order with the price band of every distinct merchant row of its merchant.
WITH
-- include: clean
, merchant_rows AS (SELECT DISTINCT * FROM merchants)
SELECT c.order_id, c.merchant_id, m.price_range
FROM clean AS c LEFT JOIN merchant_rows AS m ON m.id = c.merchant_id
