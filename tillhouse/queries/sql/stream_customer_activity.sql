SELECT
    customer_id,
    min(order_timestamp) AS first_order_timestamp,
    max(order_timestamp) AS last_order_timestamp,
    count(DISTINCT order_id) AS frequency,
    sum(net_revenue)::DECIMAL(18, 2) AS total_net_spend
FROM priced_order_lines
WHERE order_status = 'Completed'
GROUP BY ALL
