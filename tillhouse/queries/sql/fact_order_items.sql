SELECT
    item_key, feed_seq, order_key, order_id, customer_key, product_key, date_key, channel_key,
    quantity, unit_price, unit_cost, discount_percent, gross_revenue, discount_amount, net_revenue, cogs,
    (net_revenue - cogs)::DECIMAL(18, 2) AS gross_profit,
    order_status,
    is_return::INT AS is_returned
FROM loaded_lines
