SELECT
    product_id, net_revenue, realized_gross_profit,
    round((100 * revenue_so_far / nullif(all_revenue, 0))::DECIMAL(28, 10), 2)::DOUBLE AS cumulative_revenue_pct,
    round((100 * profit_so_far / nullif(all_profit, 0))::DECIMAL(28, 10), 2)::DOUBLE AS cumulative_profit_pct,
    CASE
        WHEN all_revenue > 0 AND 100 * revenue_so_far <= 80 * all_revenue THEN 'Class A (Top 80% Revenue)'
        WHEN all_revenue > 0 AND 100 * revenue_so_far <= 95 * all_revenue THEN 'Class B (Next 15% Revenue)'
        ELSE 'Class C (Long Tail 5%)'
    END AS abc_revenue_class
FROM (
    SELECT
        *,
        sum(net_revenue) OVER (ORDER BY net_revenue DESC, product_id) AS revenue_so_far,
        sum(realized_gross_profit) OVER (ORDER BY realized_gross_profit DESC, product_id) AS profit_so_far,
        sum(net_revenue) OVER () AS all_revenue,
        sum(realized_gross_profit) OVER () AS all_profit
    FROM product_performance
)
