SELECT
    risk_filter,
    (row_number() OVER (PARTITION BY risk_filter ORDER BY customer_id))::INT AS list_position,
    customer_id, loyalty_tier, region, recency_days, frequency, total_net_spend, churn_probability, risk_tier,
    prescribed_action
FROM (SELECT unnest(['All Tiers', risk_tier]) AS risk_filter, * FROM retention_scoring_job)
QUALIFY list_position <= 100
