SELECT
    row_number() OVER (ORDER BY feed_seq) AS product_key,
    product_id, product_name, category, subcategory, unit_cost, unit_price, standard_margin_rate, supplier_lead_time_days
FROM clean_products
