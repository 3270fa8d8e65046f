SELECT
    *,
    (sum(net_revenue) OVER (
        PARTITION BY channel_name ORDER BY full_date RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW
    ))::DECIMAL(18, 2) AS rolling_90d_revenue
FROM daily_channel_revenue
