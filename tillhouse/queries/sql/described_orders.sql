-- Each order with the attributes of its customer, date and channel, and the amounts that it realized.
SELECT
    *,
    order_status = 'Completed' AS is_completed,
    if(is_completed, net_amount, 0) AS revenue,
    if(is_completed, gross_margin, 0) AS profit
FROM fact_orders
JOIN dim_customer USING (customer_key)
JOIN dim_date USING (date_key)
JOIN dim_channel USING (channel_key)
