SELECT
    category,
    sum(realized_net_revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(realized_gross_margin)::DECIMAL(18, 2) AS gross_margin,
    100 * sum(realized_gross_margin) / nullif(sum(realized_net_revenue), 0) AS margin_pct
FROM priced_order_lines
JOIN clean_products USING (product_id)
WHERE order_status = 'Completed'
GROUP BY ALL
