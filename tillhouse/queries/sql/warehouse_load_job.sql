SELECT
    table_name,
    count(*) AS row_count,
    count(DISTINCT own_key) AS distinct_keys,
    min(own_key) AS min_key,
    max(own_key) AS max_key,
    sum(net)::DECIMAL(18, 2) AS net_total
FROM (
    SELECT 'fact_orders' AS table_name, order_key AS own_key, net_amount AS net FROM fact_orders
    UNION ALL SELECT 'fact_order_items', item_key, net_revenue FROM fact_order_items
    UNION ALL SELECT 'dim_customer', customer_key, NULL FROM dim_customer
    UNION ALL SELECT 'dim_product', product_key, NULL FROM dim_product
    UNION ALL SELECT 'dim_channel', channel_key, NULL FROM dim_channel
    UNION ALL SELECT 'dim_date', date_key, NULL FROM dim_date
)
GROUP BY ALL
