-- Spark SQL over the published star: completed trade in and out of the holiday season.
SELECT
    calendar_year,
    is_holiday_season,
    category,
    platform_type,
    count(DISTINCT order_key) AS order_count,
    count(DISTINCT customer_key) AS customer_count,
    sum(quantity) AS units,
    CAST(sum(net_revenue) AS DECIMAL(18, 2)) AS net_revenue,
    CAST(sum(gross_profit) AS DECIMAL(18, 2)) AS gross_profit
FROM fact_order_items
JOIN dim_date USING (date_key)
JOIN dim_channel USING (channel_key)
JOIN dim_product USING (product_key)
WHERE order_status = 'Completed'
GROUP BY calendar_year, is_holiday_season, category, platform_type
