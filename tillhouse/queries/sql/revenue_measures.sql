SELECT
    year_month, channel_name,
    sum(gross_amount)::DECIMAL(18, 2) AS total_gross_revenue,
    sum(discount_amount)::DECIMAL(18, 2) AS total_discounts,
    sum(revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(revenue - profit)::DECIMAL(18, 2) AS total_cogs,
    sum(profit)::DECIMAL(18, 2) AS gross_profit,
    coalesce(sum(profit) / nullif(sum(revenue), 0), 0) AS gross_margin_rate,
    coalesce(sum(discount_amount) / nullif(sum(gross_amount), 0), 0) AS effective_discount_rate
FROM described_orders
GROUP BY ALL
