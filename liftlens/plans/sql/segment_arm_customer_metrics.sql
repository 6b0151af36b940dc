-- Six metrics per segment, arm and customer over the enriched orders: sums over rows,
-- distinct orders as counts, exact ratios rounded half away from zero to 5 decimals.
-- Reads the customer-to-arm rows from a view named assignments.
WITH
-- include: clean
,
-- include: enriched
,
-- include: metrics
SELECT * FROM metrics
