SELECT
    count(*) AS total_customers,
    count(*) FILTER (churn_probability >= 0.13) AS targeted_customers,
    100 * targeted_customers / nullif(total_customers, 0) AS targeted_pct,
    (15 * targeted_customers)::DECIMAL(18, 2) AS campaign_cost,
    (42 * targeted_customers)::DECIMAL(18, 2) AS expected_saved,
    (27 * targeted_customers)::DECIMAL(18, 2) AS net_return
FROM score_customers
