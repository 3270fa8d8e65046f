SELECT
    order_key, order_id,
    first(customer_key ORDER BY feed_seq) AS customer_key,
    first(date_key ORDER BY feed_seq) AS date_key,
    first(channel_key ORDER BY feed_seq) AS channel_key,
    first(order_timestamp ORDER BY feed_seq) AS order_timestamp,
    first(order_status ORDER BY feed_seq) AS order_status,
    first(payment_method ORDER BY feed_seq) FILTER (payment_method IS NOT NULL) AS payment_method,
    bool_or(is_return)::INT AS is_returned,
    sum(gross_revenue)::DECIMAL(18, 2) AS gross_amount,
    sum(discount_amount)::DECIMAL(18, 2) AS discount_amount,
    sum(net_revenue)::DECIMAL(18, 2) AS net_amount,
    sum(cogs)::DECIMAL(18, 2) AS cogs_amount,
    sum(net_revenue - cogs)::DECIMAL(18, 2) AS gross_margin,
    sum(quantity)::BIGINT AS item_count,
    first(shipping_cost ORDER BY feed_seq) FILTER (shipping_cost IS NOT NULL) AS shipping_cost,
    first(delivery_days ORDER BY feed_seq) FILTER (delivery_days IS NOT NULL) AS delivery_days
FROM loaded_lines
GROUP BY order_key, order_id
