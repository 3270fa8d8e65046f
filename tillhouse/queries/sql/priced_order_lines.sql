WITH amounts AS (
    SELECT
        line.*, product.unit_cost,
        (quantity * line.unit_price::DECIMAL(24, 2))::DECIMAL(18, 2) AS gross_revenue,
        round(gross_revenue::DECIMAL(24, 2) * discount_percent, 2)::DECIMAL(18, 2) AS discount_amount,
        (gross_revenue - discount_amount)::DECIMAL(18, 2) AS net_revenue,
        (quantity * product.unit_cost::DECIMAL(24, 2))::DECIMAL(18, 2) AS cogs
    FROM clean_order_lines AS line
    LEFT JOIN clean_products AS product USING (product_id)
)
SELECT
    *,
    if(order_status = 'Completed', net_revenue, 0)::DECIMAL(18, 2) AS realized_net_revenue,
    if(order_status = 'Completed', cogs, 0)::DECIMAL(18, 2) AS realized_cogs,
    (realized_net_revenue - realized_cogs)::DECIMAL(18, 2) AS realized_gross_margin
FROM amounts
