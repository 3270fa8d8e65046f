SELECT report_name, row_count, coalesce(summed, 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'executive_scorecard' AS report_name, count(*) AS row_count, sum(net_revenue) AS summed FROM executive_scorecard
    UNION ALL SELECT 'monthly_trend', count(*), sum(net_revenue) FROM monthly_trend
    UNION ALL SELECT 'cohort_matrix', count(*), sum(initial_size)::BIGINT FROM cohort_matrix
    UNION ALL SELECT 'rfm_summary', count(*), sum(total_net_revenue) FROM rfm_summary
    UNION ALL SELECT 'pareto_curve', count(*), sum(sku_net_revenue) FROM pareto_curve
    UNION ALL SELECT 'abc_summary', count(*), sum(class_total_revenue) FROM abc_summary
    UNION ALL SELECT 'discount_profitability', count(*), sum(realized_net_revenue) FROM discount_profitability
    UNION ALL SELECT 'channel_clv', count(*), sum(total_revenue) FROM channel_clv
)
