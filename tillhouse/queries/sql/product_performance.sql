SELECT
    product_id, product_name, category, subcategory,
    sum(quantity)::BIGINT AS total_units_sold,
    sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
    sum(discount_amount)::DECIMAL(18, 2) AS total_discounts,
    sum(revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(cogs)::DECIMAL(18, 2) AS total_cogs,
    sum(profit)::DECIMAL(18, 2) AS realized_gross_profit,
    round((100 * sum(profit) / nullif(sum(revenue), 0))::DECIMAL(28, 10), 2)::DOUBLE AS realized_margin_pct,
    (100 * standard_margin_rate)::DOUBLE AS target_margin_pct,
    round(realized_margin_pct - target_margin_pct, 2) AS margin_variance_pts
FROM described_items
WHERE is_completed
GROUP BY product_id, product_name, category, subcategory, standard_margin_rate
