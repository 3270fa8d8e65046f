SELECT
    category,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(discount_amount) / nullif(sum(gross_revenue), 0), 0) AS effective_discount_rate,
    coalesce(sum(profit) / nullif(sum(revenue), 0), 0) AS gross_margin_rate
FROM described_items
GROUP BY ALL
