SELECT calendar.*, coalesce(placed, 0) AS total_orders, coalesce(earned, 0)::DECIMAL(18, 2) AS net_revenue
FROM dim_date AS calendar
LEFT JOIN (SELECT date_key, count(*) AS placed, sum(revenue) AS earned FROM described_orders GROUP BY ALL) USING (date_key)
