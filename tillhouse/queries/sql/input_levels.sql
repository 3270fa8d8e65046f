-- The six text model inputs, one row per customer and input.
SELECT customer_id, feature_name, coalesce(written, 'Unknown') AS match_value
FROM churn_feature_job UNPIVOT INCLUDE NULLS (
    written FOR feature_name IN (region, acquisition_channel, loyalty_tier, primary_channel, primary_payment, income_bracket)
)
