SELECT customer_id, tenure_days, recency_days, orders_last_30d, orders_last_90d, order_velocity_ratio FROM churn_feature_job
