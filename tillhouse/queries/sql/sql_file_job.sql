SELECT
    calendar_year, is_holiday_season, category, platform_type,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_key) AS customer_count,
    sum(quantity)::BIGINT AS units,
    sum(revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(profit)::DECIMAL(18, 2) AS gross_profit
FROM described_items
WHERE is_completed
GROUP BY ALL
