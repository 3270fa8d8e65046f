-- The priced lines that have all four parents, with every key.
SELECT
    row_number() OVER (ORDER BY feed_seq) AS item_key,
    dense_rank() OVER (ORDER BY order_id) AS order_key,
    customer_key, product_key, date_key, channel_key, line.*
FROM priced_order_lines AS line
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
JOIN dim_channel ON channel_name = channel
JOIN dim_date ON full_date = order_date
