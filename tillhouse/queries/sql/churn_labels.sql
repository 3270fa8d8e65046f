SELECT customer_id, churn_90d FROM churn_feature_job
