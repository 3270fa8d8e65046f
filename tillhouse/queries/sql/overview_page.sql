WITH shoppers AS (
    SELECT * FROM described_orders
    WHERE channel_name IN ('Web', 'Mobile App') AND loyalty_tier IN ('Silver', 'Gold', 'Platinum')
        AND region IN ('Harbour Coast', 'Lake Counties', 'High Plains') AND month_number BETWEEN 4 AND 9
), labels AS (
    SELECT 'ribbon' AS panel, 'All' AS label
    UNION ALL SELECT 'month', '2025-0' || unnest(range(4, 10))
    UNION ALL SELECT 'channel', unnest(['Web', 'Mobile App'])
), own AS (
    SELECT
        panel, label, customer_id, is_returned, revenue, profit,
        calendar_year = 2025 AS is_now,
        is_now AND is_completed AS is_sale,
        count(*) FILTER (calendar_year = 2025 AND is_completed) OVER (PARTITION BY label, customer_id) AS purchases
    FROM labels
    LEFT JOIN shoppers ON label IN ('All', channel_name, '2025-0' || month_number)
)
SELECT
    panel, label,
    coalesce(sum(revenue) FILTER (is_now), 0)::DECIMAL(18, 2) AS net_revenue,
    coalesce(sum(revenue) FILTER (NOT is_now), 0)::DECIMAL(18, 2) AS net_revenue_py,
    coalesce(net_revenue / nullif(net_revenue_py, 0) - 1, 0) AS yoy_growth,
    coalesce(sum(profit) FILTER (is_now), 0)::DECIMAL(18, 2) AS gross_profit,
    coalesce(gross_profit / nullif(net_revenue, 0), 0) AS gross_margin_rate,
    count(*) FILTER (is_sale) AS completed_orders,
    coalesce(net_revenue / nullif(completed_orders, 0), 0) AS average_order_value,
    count(DISTINCT customer_id) FILTER (is_sale) AS active_customers,
    coalesce(count(DISTINCT customer_id) FILTER (purchases > 1) / nullif(active_customers, 0), 0) AS repeat_customer_rate,
    coalesce(avg(is_returned) FILTER (is_now), 0) AS return_rate,
    CASE WHEN return_rate < 0.06 THEN 'Green' WHEN return_rate > 0.09 THEN 'Red' END AS return_signal
FROM own
GROUP BY panel, label
