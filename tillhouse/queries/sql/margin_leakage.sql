SELECT
    product_id, product_name, category,
    target_margin_pct AS standard_margin_pct,
    realized_margin_pct,
    0 - margin_variance_pts AS margin_erosion_pts,
    (margin_variance_pts < -5) IS TRUE AS is_leaking,
    total_orders, returned_orders,
    returned_orders / total_orders AS return_rate
FROM product_performance
JOIN (
    SELECT
        product_id,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT order_id) FILTER (whole_order.is_returned = 1) AS returned_orders
    FROM loaded_lines JOIN fact_orders AS whole_order USING (order_id)
    GROUP BY ALL
) USING (product_id)
