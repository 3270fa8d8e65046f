SELECT customer_id, return_rate, cancellation_rate, primary_channel, primary_payment, distinct_categories
FROM churn_feature_job
