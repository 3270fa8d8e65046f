SELECT
    (3 - bit_count(grouping(item.category, item.region, item.channel_name)))::INT AS depth,
    coalesce(item.category, 'All') AS category,
    coalesce(item.region, 'All') AS region,
    coalesce(item.channel_name, 'All') AS channel_name,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS net_revenue
FROM described_items AS item
WHERE is_completed
GROUP BY ROLLUP (item.category, item.region, item.channel_name)
