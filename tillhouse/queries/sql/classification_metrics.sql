SELECT
    tn, fp, fn, tp,
    coalesce(round((tp / nullif(tp + fp, 0))::DECIMAL(28, 10), 4)::DOUBLE, 0) AS "precision",
    coalesce(round((tp / nullif(tp + fn, 0))::DECIMAL(28, 10), 4)::DOUBLE, 0) AS recall,
    coalesce(round((2 * tp / nullif(2 * tp + fp + fn, 0))::DECIMAL(28, 10), 4)::DOUBLE, 0) AS f1,
    coalesce(round(squared_error::DECIMAL(28, 10), 4)::DOUBLE, 0) AS brier_score
FROM (
    SELECT
        count(*) FILTER (churn_probability < 0.5 AND churn_90d = 0) AS tn,
        count(*) FILTER (churn_probability >= 0.5 AND churn_90d = 0) AS fp,
        count(*) FILTER (churn_probability < 0.5 AND churn_90d = 1) AS fn,
        count(*) FILTER (churn_probability >= 0.5 AND churn_90d = 1) AS tp,
        avg((churn_probability - churn_90d) ** 2) AS squared_error
    FROM retention_scoring_job
)
