banded AS (
    SELECT *, CASE WHEN regexp_full_match(trim(price_range, E' \t\r\n'), '[+-]?[0-9]+')
        THEN TRY_CAST(trim(price_range, E' \t\r\n') AS INTEGER) END AS band
    FROM enriched
),
sums AS (
    SELECT customer_categorization, is_target, customer_id,
        sum(EXACT(order_total_amount)) AS amount,
        count(DISTINCT customer_id) AS n_customers,
        count(DISTINCT order_id) AS n_orders,
        sum(EXACT(items_tt)) AS items,
        count(DISTINCT CASE WHEN band IN (1, 2, 3) THEN order_id END) AS n_low,
        count(DISTINCT CASE WHEN band IN (4, 5) THEN order_id END) AS n_high
    FROM banded
    GROUP BY customer_categorization, is_target, customer_id
),
metrics AS (
    SELECT customer_categorization, is_target, customer_id,
        RATIO5(amount, n_customers) AS gmv_per_user,
        RATIO5(amount, n_orders) AS aov,
        CAST(n_orders AS BIGINT) AS freq,
        RATIO5(items, n_orders) AS items_per_order,
        CAST(n_low AS BIGINT) AS freq_low_price_range,
        CAST(n_high AS BIGINT) AS freq_high_price_range
    FROM sums
)
