SELECT
    customer_id, first_name || ' ' || last_name AS customer_name, email, buyer.loyalty_tier, customer_segment,
    recency_days, frequency, monetary_value, risk_tier, prescribed_action
FROM rfm_scores
JOIN rfm_segments USING (customer_id)
JOIN dim_customer AS buyer USING (customer_id)
LEFT JOIN (SELECT customer_id, risk_tier, prescribed_action FROM retention_scoring_job) USING (customer_id)
