SELECT
    line.*,
    buyer.* EXCLUDE (customer_id, feed_seq),
    product_name, category, subcategory, standard_margin_rate, supplier_lead_time_days,
    (order_date - acquisition_date)::INT AS customer_tenure_days_at_order
FROM priced_order_lines AS line
JOIN clean_customers AS buyer ON buyer.customer_id = line.customer_id
JOIN clean_products AS product ON product.product_id = line.product_id
