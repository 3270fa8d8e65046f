SELECT channel, earned::DECIMAL(18, 2) AS net_revenue, 100 * earned / nullif(sum(earned) OVER (), 0) AS revenue_share_pct
FROM (
    SELECT channel, sum(net_revenue) AS earned
    FROM priced_order_lines
    WHERE order_status = 'Completed' AND channel IS NOT NULL
    GROUP BY ALL
)
