-- ROC-AUC by the rank-sum formula, and average precision as the mean precision at each churner.
WITH scoped AS (
    SELECT
        unnest(['overall', 'tier']) AS scope, unnest(['All', coalesce(loyalty_tier, 'Unknown')]) AS tier,
        churn_probability, churn_90d
    FROM retention_scoring_job
), ranked AS (
    SELECT
        *,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS midrank,
        avg(churn_90d) OVER (PARTITION BY scope, tier ORDER BY churn_probability DESC) AS precision_here
    FROM scoped
    WINDOW upwards AS (PARTITION BY scope, tier ORDER BY churn_probability)
)
SELECT
    scope, tier AS loyalty_tier,
    count(*) AS customers,
    sum(churn_90d)::BIGINT AS churners,
    round(((sum(midrank * churn_90d) - churners * (churners + 1) / 2) / nullif(churners * (customers - churners), 0))::DECIMAL(28, 10), 4)::DOUBLE
        AS roc_auc,
    round((avg(precision_here) FILTER (churn_90d = 1))::DECIMAL(28, 10), 4)::DOUBLE AS pr_auc
FROM ranked
GROUP BY scope, tier
