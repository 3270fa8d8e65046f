SELECT
    year_month, region,
    count(*) AS total_orders,
    count(*) FILTER (is_completed) AS completed_orders,
    count(*) FILTER (is_returned = 1) AS returned_orders,
    avg(is_returned) AS return_rate,
    coalesce(avg(net_amount) FILTER (is_completed), 0) AS average_order_value,
    avg(delivery_days) FILTER (is_completed) AS avg_delivery_days
FROM described_orders
GROUP BY ALL
