SELECT
    feed_seq, order_id, customer_id, ordered_at AS order_timestamp,
    CASE
        WHEN channel IN ('web', 'WEB', 'Online-Web') THEN 'Web'
        WHEN channel IN ('mobile_app', 'Mobile-App', 'APP') THEN 'Mobile App'
        WHEN channel IN ('in_store', 'INSTORE', 'Physical Store') THEN 'In-Store'
        ELSE channel
    END AS channel,
    payment_method, product_id, abs(quantity) AS quantity, unit_price, discount_percent, shipping_cost,
    order_status, delivery_days,
    ordered_at::DATE AS order_date,
    strftime(ordered_at, '%Y-%m') AS order_year_month,
    order_status = 'Returned' OR quantity < 0 AS is_return
FROM distinct_order_lines
WHERE COLUMNS('^(ordered_at|order_id|customer_id|product_id|order_status)$') IS NOT NULL
    AND quantity <> 0 AND unit_price >= 0 AND discount_percent BETWEEN 0 AND 1
