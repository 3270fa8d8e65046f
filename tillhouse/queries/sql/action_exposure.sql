SELECT
    prescribed_action,
    count(*) AS customer_count,
    sum(if(churn_probability >= 0.5, total_net_spend, 0))::DECIMAL(18, 2) AS at_risk_revenue
FROM retention_scoring_job
GROUP BY ALL
