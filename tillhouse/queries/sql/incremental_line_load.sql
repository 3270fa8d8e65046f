SELECT
    batch_quarter, order_year_month,
    count(*) AS lines_added,
    sum(realized_net_revenue)::DECIMAL(18, 2) AS revenue_added,
    (sum(count(*)) OVER so_far)::BIGINT AS lines_after,
    (sum(sum(realized_net_revenue)) OVER so_far)::DECIMAL(18, 2) AS revenue_after
FROM priced_order_lines
JOIN line_batches USING (feed_seq)
GROUP BY batch_quarter, order_year_month
WINDOW so_far AS (PARTITION BY order_year_month ORDER BY batch_quarter)
