-- GMV per user of new customers up to 100 and active customers up to 500, per arm.
WITH
-- include: clean
,
-- include: enriched
,
-- include: metrics
SELECT customer_categorization, is_target, customer_id, gmv_per_user
FROM metrics
WHERE is_target IN ('target', 'control')
    AND ((customer_categorization = 'new' AND gmv_per_user <= 100)
        OR (customer_categorization = 'active' AND gmv_per_user <= 500))
