SELECT
    calendar_year, calendar_quarter, loyalty_tier,
    count(*) FILTER (bought > 0) AS active_customers,
    count(*) FILTER (bought > 1) AS repeat_customers,
    coalesce(avg((bought > 1)::INT) FILTER (bought > 0), 0) AS repeat_customer_rate,
    coalesce(avg(spend) FILTER (bought > 0), 0) AS arpu,
    avg(spend) FILTER (bought > 0) AS clv_historical
FROM (
    SELECT calendar_year, calendar_quarter, loyalty_tier, customer_id,
        count(*) FILTER (is_completed) AS bought, sum(revenue) AS spend
    FROM described_orders
    GROUP BY ALL
)
GROUP BY ALL
