SELECT
    earned::DECIMAL(18, 2) AS net_revenue,
    spent::DECIMAL(18, 2) AS cogs,
    (earned - spent)::DECIMAL(18, 2) AS gross_profit,
    100 * (earned - spent) / nullif(earned, 0) AS gross_margin_pct,
    completed_lines,
    earned / nullif(completed_lines, 0) AS revenue_per_line,
    return_rate_pct
FROM (
    SELECT
        coalesce(sum(realized_net_revenue), 0) AS earned,
        coalesce(sum(realized_cogs), 0) AS spent,
        count(*) FILTER (order_status = 'Completed') AS completed_lines,
        100 * avg(is_return::INT) AS return_rate_pct
    FROM priced_order_lines
)
