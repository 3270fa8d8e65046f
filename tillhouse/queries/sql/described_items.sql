-- Each item with the attributes of its own parents, and the amounts that it realized.
SELECT
    item.*, product_id, product_name, category, subcategory, standard_margin_rate, region, channel_name, platform_type,
    calendar_year, is_holiday_season,
    order_status = 'Completed' AS is_completed,
    if(is_completed, net_revenue, 0) AS revenue,
    if(is_completed, gross_profit, 0) AS profit
FROM fact_order_items AS item
JOIN dim_product USING (product_key)
JOIN dim_customer USING (customer_key)
JOIN dim_date USING (date_key)
JOIN dim_channel USING (channel_key)
