SELECT
    threshold_pct::INT AS threshold_pct, tp, fp, fn,
    (42 * tp - 15 * (tp + fp))::DECIMAL(18, 2) AS net_profit,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT
        threshold_pct,
        count(*) FILTER (basis_points >= 100 * threshold_pct AND churn_90d = 1) AS tp,
        count(*) FILTER (basis_points >= 100 * threshold_pct AND churn_90d = 0) AS fp,
        count(*) FILTER (basis_points < 100 * threshold_pct AND churn_90d = 1) AS fn
    FROM (
        SELECT unnest(generate_series(5, 95)) AS threshold_pct, round(10000 * churn_probability) AS basis_points, churn_90d
        FROM retention_scoring_job
    )
    GROUP BY threshold_pct
)
