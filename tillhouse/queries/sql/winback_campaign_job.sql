WITH due AS (
    SELECT features.*, to_json(features) AS inputs
    FROM point_in_time_features AS features
    JOIN winback_dates AS dates ON dates.customer_id = features.customer_id AND midnight = cutoff_date
), scored AS (
    SELECT *, (
        SELECT coalesce(sum(weight * CASE
            WHEN feature_name = 'intercept' THEN 1
            WHEN feature_name IN (SELECT feature_name FROM input_values) THEN (inputs ->> feature_name)::DOUBLE
            WHEN feature_name IN (SELECT feature_name FROM input_levels)
                THEN (coalesce(inputs ->> feature_name, 'Unknown') = match_value)::INT
        END), 0)
        FROM churn_scorecard
    ) AS log_odds
    FROM due
)
SELECT
    cutoff_date AS run_date, customer_id, email, recency_days, frequency, total_net_spend,
    round(1 / (1 + exp(least(-log_odds, 700))), 4) AS churn_probability,
    CASE
        WHEN churn_probability >= 0.80 THEN 'Critical Risk'
        WHEN churn_probability >= 0.50 THEN 'High Risk'
        WHEN churn_probability >= 0.25 THEN 'Moderate Risk'
        ELSE 'Low Risk (Healthy)'
    END AS risk_tier,
    CASE risk_tier
        WHEN 'Critical Risk' THEN if(
            total_net_spend > 800 OR loyalty_tier IN ('Gold', 'Platinum'),
            'VIP Concierge Outreach + Personalized Re-engagement Gift', 'Automated Win-Back 20% Discount Voucher'
        )
        WHEN 'High Risk' THEN if(
            total_net_spend > 500,
            'Targeted Product Recommendation + Free Shipping Perk', 'Dynamic Cart Abandonment / Catalog Push'
        )
        WHEN 'Moderate Risk' THEN 'Category Exploration Newsletter + Loyalty Point Bonus'
        ELSE 'Standard Marketing Cadence / Cross-Sell'
    END AS prescribed_action,
    churn_probability >= 0.13 AS is_targeted
FROM scored
LEFT JOIN (SELECT customer_id, email FROM clean_customers) USING (customer_id)
