SELECT
    calendar_year,
    count(*) AS total_orders_placed,
    count(*) FILTER (is_completed) AS completed_orders,
    count(*) FILTER (order_status = 'Returned') AS returned_orders,
    count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
    count(DISTINCT customer_id) AS active_purchasers,
    sum(gross_amount)::DECIMAL(18, 2) AS gross_merchandise_value,
    sum(discount_amount)::DECIMAL(18, 2) AS total_discounts,
    sum(item_count)::BIGINT AS total_units_ordered,
    sum(revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(revenue - profit)::DECIMAL(18, 2) AS cogs,
    sum(profit)::DECIMAL(18, 2) AS gross_profit,
    round((100 * sum(profit) / nullif(sum(revenue), 0))::DECIMAL(28, 10), 2)::DOUBLE AS gross_margin_pct,
    round((sum(revenue) / nullif(completed_orders, 0))::DECIMAL(28, 10), 2)::DOUBLE AS aov,
    round((sum(revenue) / nullif(active_purchasers, 0))::DECIMAL(28, 10), 2)::DOUBLE AS arpu,
    round((100 * returned_orders / count(*))::DECIMAL(28, 10), 2)::DOUBLE AS return_rate_pct,
    round((100 * cancelled_orders / count(*))::DECIMAL(28, 10), 2)::DOUBLE AS cancellation_rate_pct,
    round((avg(delivery_days) FILTER (is_completed))::DECIMAL(28, 10), 1)::DOUBLE AS avg_delivery_days
FROM described_orders
GROUP BY calendar_year
