clean AS (
    SELECT customer_id, items, merchant_id, order_created_at, order_id, order_total_amount
    FROM (
        SELECT *, INSTANT_US(order_created_at) AS instant_us
        FROM order_log
        WHERE customer_id IS NOT NULL
    ) AS versions
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY instant_us DESC NULLS LAST, customer_id DESC NULLS LAST, items DESC NULLS LAST,
            merchant_id DESC NULLS LAST, order_created_at DESC NULLS LAST, order_total_amount DESC NULLS LAST
    ) = 1
),
clean_weeks AS (
    SELECT *, WEEK_OF(instant_us) AS week
    FROM (SELECT *, INSTANT_US(order_created_at) AS instant_us FROM clean) AS timed
),
activity AS (
    SELECT week, customer_id, count(DISTINCT order_id) AS orders_by_week
    FROM clean_weeks
    GROUP BY week, customer_id
),
gaps AS (
    SELECT week, customer_id, orders_by_week,
        lag(orders_by_week) OVER w AS orders_last_week,
        lag(week) OVER w AS previous_order
    FROM activity
    WINDOW w AS (PARTITION BY customer_id ORDER BY week ASC NULLS FIRST)
),
segments AS (
    SELECT week, customer_id, orders_by_week, orders_last_week, previous_order,
        CAST(date_diff('day', previous_order, week) AS DOUBLE) / 7 AS week_diff,
        CASE
            WHEN orders_last_week IS NULL THEN 'new'
            WHEN CAST(date_diff('day', previous_order, week) AS DOUBLE) / 7 = 1 AND orders_last_week >= 3 THEN 'active engaged'
            WHEN CAST(date_diff('day', previous_order, week) AS DOUBLE) / 7 = 1 AND orders_last_week IN (1, 2) THEN 'active'
            WHEN CAST(date_diff('day', previous_order, week) AS DOUBLE) / 7 = 2 THEN 'early churn'
            WHEN CAST(date_diff('day', previous_order, week) AS DOUBLE) / 7 = 3 THEN 'middle churn'
            WHEN CAST(date_diff('day', previous_order, week) AS DOUBLE) / 7 >= 4 THEN 'late/lost churn'
            ELSE 'others'
        END AS customer_categorization
    FROM gaps
)
