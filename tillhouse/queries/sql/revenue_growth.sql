WITH monthly AS (
    SELECT channel_name, date_trunc('month', full_date) AS began, sum(net_revenue) AS earned
    FROM daily_channel_revenue
    GROUP BY ALL
)
SELECT
    this.channel_name,
    strftime(this.began, '%Y-%m') AS year_month,
    this.earned::DECIMAL(18, 2) AS net_revenue,
    coalesce(year_ago.earned, 0)::DECIMAL(18, 2) AS net_revenue_py,
    coalesce((this.earned - year_ago.earned) / nullif(year_ago.earned, 0), 0) AS yoy_growth,
    coalesce(month_ago.earned, 0)::DECIMAL(18, 2) AS net_revenue_pm,
    coalesce((this.earned - month_ago.earned) / nullif(month_ago.earned, 0), 0) AS mom_growth
FROM monthly AS this
LEFT JOIN monthly AS year_ago
    ON year_ago.channel_name = this.channel_name AND year_ago.began = this.began - INTERVAL 1 YEAR
LEFT JOIN monthly AS month_ago
    ON month_ago.channel_name = this.channel_name AND month_ago.began = this.began - INTERVAL 1 MONTH
