-- A line counts if its earliest copy came in time.
SELECT
    order_date,
    coalesce(channel, 'Unknown') AS channel,
    count(*) AS line_count,
    count(*) FILTER (is_return) AS return_lines,
    sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
    sum(discount_amount)::DECIMAL(18, 2) AS discounts,
    sum(realized_net_revenue)::DECIMAL(18, 2) AS net_revenue
FROM priced_order_lines
WHERE feed_seq IN (SELECT feed_seq FROM distinct_order_lines WHERE received_at <= ordered_at + INTERVAL 72 HOURS)
GROUP BY ALL
