-- What the sketches of active customers estimate. Rows without orders are left out.
SELECT calendar.full_date, scope AS channel_name, count(*) AS completed_orders, count(DISTINCT customer_id) AS active_customers
FROM dim_date AS calendar
JOIN (SELECT unnest([channel_name, 'All']) AS scope, full_date, customer_id FROM described_orders WHERE is_completed) AS sale
    ON sale.full_date BETWEEN calendar.full_date - 89 AND calendar.full_date
GROUP BY ALL
