WITH line_months AS (
    SELECT order_year_month, count(*) AS line_count, sum(net_revenue) AS line_net FROM priced_order_lines GROUP BY ALL
), orphan_months AS (
    SELECT strftime(order_date, '%Y-%m') AS order_year_month, count(*) AS size, sum(net_revenue) AS net
    FROM orphan_lines GROUP BY ALL
), item_months AS (
    SELECT order_year_month, count(*) AS size, sum(net_revenue) AS net FROM loaded_lines GROUP BY ALL
), order_months AS (
    SELECT year_month AS order_year_month, count(*) AS size, sum(net_amount) AS net FROM described_orders GROUP BY ALL
)
SELECT
    order_year_month, line_count, line_net::DECIMAL(18, 2) AS line_net,
    coalesce(orphan_months.size, 0) AS orphan_count, coalesce(orphan_months.net, 0)::DECIMAL(18, 2) AS orphan_net,
    coalesce(item_months.size, 0) AS item_count, coalesce(item_months.net, 0)::DECIMAL(18, 2) AS item_net,
    coalesce(order_months.size, 0) AS order_count, coalesce(order_months.net, 0)::DECIMAL(18, 2) AS order_net,
    (item_net - order_net)::DECIMAL(18, 2) AS timing_difference
FROM line_months
LEFT JOIN orphan_months USING (order_year_month)
LEFT JOIN item_months USING (order_year_month)
LEFT JOIN order_months USING (order_year_month)
