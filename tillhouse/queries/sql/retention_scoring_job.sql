SELECT
    *,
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
    END AS prescribed_action
FROM churn_feature_job
JOIN score_customers USING (customer_id)
