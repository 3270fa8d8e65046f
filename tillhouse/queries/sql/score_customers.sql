WITH terms AS (
    SELECT customer_id, (SELECT coalesce(sum(weight), 0) FROM churn_scorecard WHERE feature_name = 'intercept') AS effect
    FROM churn_feature_job
    UNION ALL SELECT customer_id, weight * number FROM input_values JOIN churn_scorecard USING (feature_name)
    UNION ALL SELECT customer_id, weight FROM input_levels JOIN churn_scorecard USING (feature_name, match_value)
)
SELECT
    customer_id,
    round(1 / (1 + exp(least(-sum(effect), 700))), 4) AS churn_probability,
    CASE
        WHEN churn_probability >= 0.80 THEN 'Critical Risk'
        WHEN churn_probability >= 0.50 THEN 'High Risk'
        WHEN churn_probability >= 0.25 THEN 'Moderate Risk'
        ELSE 'Low Risk (Healthy)'
    END AS risk_tier
FROM terms
GROUP BY customer_id
