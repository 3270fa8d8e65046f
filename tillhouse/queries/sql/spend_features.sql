SELECT
    customer_id, frequency, total_net_spend, avg_order_value, max_order_value, total_gross_profit, total_items,
    avg_items_per_order, avg_discount_received, gross_margin_ratio
FROM churn_feature_job
