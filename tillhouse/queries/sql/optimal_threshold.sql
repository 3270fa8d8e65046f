SELECT
    threshold_pct AS optimal_threshold_pct,
    net_profit AS max_profit,
    profit_at_default,
    (5 * net_profit)::DECIMAL(18, 2) AS annual_scaled_net_profit,
    (5 * (net_profit - profit_at_default))::DECIMAL(18, 2) AS annual_lift_over_default,
    round("precision"::DECIMAL(28, 10), 4)::DOUBLE AS precision_at_optimal,
    round(recall::DECIMAL(28, 10), 4)::DOUBLE AS recall_at_optimal,
    round(f1::DECIMAL(28, 10), 4)::DOUBLE AS f1_at_optimal
FROM (SELECT *, max(net_profit) FILTER (threshold_pct = 50) OVER () AS profit_at_default FROM threshold_curve)
ORDER BY net_profit DESC, threshold_pct
LIMIT 1
