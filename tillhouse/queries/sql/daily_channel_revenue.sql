-- Realized revenue of every channel on every calendar day.
SELECT channel_name, full_date, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS net_revenue
FROM (SELECT unnest(['Web', 'Mobile App', 'In-Store']) AS channel_name, full_date FROM dim_date)
LEFT JOIN described_orders USING (channel_name, full_date)
GROUP BY ALL
