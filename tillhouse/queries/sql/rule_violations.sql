WITH verdicts AS (
    SELECT
        'products' AS entity, feed_seq,
        unnest(['price_positive', 'cost_positive', 'price_covers_cost', 'text_present']) AS rule_name,
        unnest([
            unit_price > 0, unit_cost > 0, unit_price >= unit_cost, (product_name || category || subcategory) IS NOT NULL
        ]) AS holds
    FROM standardized_products
    UNION ALL
    SELECT
        'customers', feed_seq,
        unnest(['age_range', 'email_has_at', 'date_valid', 'text_present']),
        unnest([
            age BETWEEN 18 AND 100, email LIKE '%@%', acquisition_date IS NOT NULL,
            (first_name || last_name || email || region || acquisition_channel || loyalty_tier) IS NOT NULL
        ])
    FROM standardized_customers
    UNION ALL
    SELECT
        'orders', feed_seq,
        unnest(['fields_present', 'timestamp_valid', 'quantity_nonzero', 'price_nonnegative', 'discount_range']),
        unnest([
            (order_id || customer_id || product_id || order_status) IS NOT NULL, ordered_at IS NOT NULL,
            quantity <> 0, unit_price >= 0, discount_percent BETWEEN 0 AND 1
        ])
    FROM distinct_order_lines
)
SELECT
    entity, rule_name,
    count(*) AS checked_rows,
    count(*) FILTER (holds IS NOT TRUE) AS violations,
    min(feed_seq) FILTER (holds IS NOT TRUE) AS first_feed_seq
FROM verdicts
GROUP BY ALL
