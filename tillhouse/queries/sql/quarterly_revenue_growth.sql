WITH grid AS (
    SELECT region, unnest(generate_series(DATE '2024-01-01', DATE '2025-10-01', INTERVAL 3 MONTH))::DATE AS period_start
    FROM (SELECT DISTINCT region FROM dim_customer)
), quarterly AS (
    SELECT region, period_start, coalesce(sum(revenue), 0) AS earned
    FROM grid
    LEFT JOIN (SELECT region, date_trunc('quarter', full_date)::DATE AS period_start, revenue FROM described_orders)
        USING (region, period_start)
    GROUP BY ALL
)
SELECT
    this.region, this.period_start,
    this.earned::DECIMAL(18, 2) AS net_revenue,
    coalesce(year_ago.earned, 0)::DECIMAL(18, 2) AS net_revenue_py,
    coalesce((this.earned - year_ago.earned) / nullif(year_ago.earned, 0), 0) AS yoy_growth
FROM quarterly AS this
LEFT JOIN quarterly AS year_ago
    ON year_ago.region = this.region AND year_ago.period_start = this.period_start - INTERVAL 1 YEAR
