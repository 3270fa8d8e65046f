WITH shoppers AS (
    SELECT * FROM described_orders
    WHERE channel_name IN ('Web', 'Mobile App') AND loyalty_tier IN ('Silver', 'Gold', 'Platinum')
        AND region IN ('Harbour Coast', 'Lake Counties', 'High Plains')
), chosen AS (
    SELECT * FROM shoppers WHERE full_date BETWEEN '2025-04-01' AND '2025-09-30'
), year_ago AS (
    SELECT coalesce(sum(revenue), 0) AS earned FROM shoppers WHERE full_date BETWEEN '2024-04-01' AND '2024-09-30'
), chosen_items AS (
    SELECT * FROM described_items
    WHERE is_completed AND category = 'Kitchen & Dining' AND order_id IN (SELECT order_id FROM chosen)
)
SELECT
    count(*) AS total_orders,
    coalesce(avg(is_returned), 0) AS return_rate,
    count(*) FILTER (is_completed) AS completed_orders,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS net_revenue,
    coalesce(sum(profit), 0)::DECIMAL(18, 2) AS gross_profit,
    count(DISTINCT customer_id) FILTER (is_completed) AS active_customers,
    (SELECT count(*) FROM (SELECT 1 FROM chosen WHERE is_completed GROUP BY customer_id HAVING count(*) > 1)) AS repeat_customers,
    (FROM year_ago)::DECIMAL(18, 2) AS net_revenue_py,
    coalesce(coalesce(sum(revenue), 0) / nullif((FROM year_ago), 0) - 1, 0) AS yoy_growth,
    (SELECT count(*) FROM chosen_items) AS item_count,
    (SELECT coalesce(sum(revenue), 0) FROM chosen_items)::DECIMAL(18, 2) AS item_net_revenue
FROM chosen
