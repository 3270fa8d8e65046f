SELECT
    customer_id, acquisition_channel,
    coalesce(placed, 0) AS total_orders,
    coalesce(spend, 0)::DECIMAL(18, 2) AS total_spend,
    coalesce(margin, 0)::DECIMAL(18, 2) AS total_margin,
    began AS first_order_timestamp,
    coalesce(firsts, 0) AS first_order_count,
    first_net::DECIMAL(18, 2) AS first_order_net
FROM dim_customer
LEFT JOIN (
    SELECT customer_id, count(*) AS placed, sum(revenue) AS spend, sum(profit) AS margin, min(order_timestamp) AS began
    FROM described_orders GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS firsts, sum(first_order_value) AS first_net FROM first_order_values GROUP BY ALL
) USING (customer_id)
