SELECT
    coalesce(region, 'Unknown') AS region,
    coalesce(loyalty_tier, 'Unknown') AS loyalty_tier,
    count(*) AS customers_evaluated,
    count(*) FILTER (churn_probability >= 0.5) AS at_risk_customers,
    at_risk_customers / customers_evaluated AS at_risk_ratio,
    (27 * at_risk_customers)::DECIMAL(18, 2) AS expected_recoverable_margin
FROM retention_scoring_job
GROUP BY 1, 2
