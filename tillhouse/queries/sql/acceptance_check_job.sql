WITH verdicts AS (
    SELECT 'product_integrity' AS check_name,
        count(*) OVER (PARTITION BY product_id) = 1 AND unit_cost > 0 AND unit_cost <= unit_price AS holds
    FROM clean_products
    UNION ALL
    SELECT 'customer_integrity',
        count(*) OVER (PARTITION BY customer_id) = 1 AND email LIKE '%@%' AND age BETWEEN 18 AND 100 AND region IS NOT NULL
    FROM clean_customers
    UNION ALL
    SELECT 'line_arithmetic',
        abs(gross_revenue - quantity * unit_price::DOUBLE) <= 0.02
        AND abs(discount_amount - gross_revenue * discount_percent::DOUBLE) <= 0.02
        AND abs(net_revenue + discount_amount - gross_revenue) <= 0.02 AND net_revenue >= 0
    FROM priced_order_lines
    UNION ALL
    SELECT 'customer_reference', customer_id IN (SELECT customer_id FROM clean_customers) FROM priced_order_lines
    UNION ALL
    SELECT 'product_reference', product_id IN (SELECT product_id FROM clean_products) FROM priced_order_lines
    UNION ALL
    SELECT 'feature_ranges',
        churn_90d IN (0, 1) AND frequency >= 1 AND recency_days >= 0 AND total_net_spend >= 0 AND avg_order_value >= 0
    FROM churn_feature_job
    UNION ALL
    SELECT 'velocity_ranges', orders_last_30d BETWEEN 0 AND orders_last_90d AND isfinite(order_velocity_ratio)
    FROM churn_feature_job
)
SELECT
    check_name,
    count(*) AS checked_rows,
    count(*) FILTER (holds IS NOT TRUE) AS violations,
    bool_and(holds IS TRUE) AS passed
FROM verdicts
GROUP BY ALL
