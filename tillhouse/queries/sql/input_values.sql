-- The 18 numeric model inputs, one row per customer and input, nulls included.
SELECT customer_id, feature_name, number
FROM (
    SELECT customer_id, COLUMNS(* EXCLUDE (
        customer_id, acquisition_date, churn_90d,
        region, acquisition_channel, loyalty_tier, primary_channel, primary_payment, income_bracket
    ))::DOUBLE
    FROM churn_feature_job
) UNPIVOT INCLUDE NULLS (number FOR feature_name IN (COLUMNS(* EXCLUDE (customer_id))))
