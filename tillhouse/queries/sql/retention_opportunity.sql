SELECT
    (30 * floor(recency_days / 30))::INT AS recency_from_days,
    (round(10000 * churn_probability)::INT // 500 * 5)::INT AS probability_from_pct,
    risk_tier,
    count(*) AS customer_count,
    sum(total_net_spend)::DECIMAL(18, 2) AS total_net_spend
FROM retention_scoring_job
GROUP BY ALL
