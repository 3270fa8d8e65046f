WITH per_customer AS (
    SELECT
        grouping(year_month, channel_name, loyalty_tier, region)::INT AS all_mask,
        year_month, channel_name, loyalty_tier, region,
        count(*) AS placed, count(*) FILTER (is_completed) AS bought, sum(is_returned) AS returned,
        sum(revenue) AS earned, sum(profit) AS margin
    FROM described_orders
    GROUP BY customer_id, CUBE (year_month, channel_name, loyalty_tier, region)
)
SELECT
    all_mask,
    coalesce(year_month, 'All') AS year_month,
    coalesce(channel_name, 'All') AS channel_name,
    coalesce(loyalty_tier, 'All') AS loyalty_tier,
    coalesce(region, 'All') AS region,
    sum(earned)::DECIMAL(18, 2) AS net_revenue,
    sum(margin)::DECIMAL(18, 2) AS gross_profit,
    coalesce(sum(margin) / nullif(sum(earned), 0), 0) AS gross_margin_rate,
    sum(placed)::BIGINT AS total_orders,
    sum(bought)::BIGINT AS completed_orders,
    sum(returned)::BIGINT AS returned_orders,
    coalesce(sum(earned) / nullif(sum(bought), 0), 0) AS average_order_value,
    count(*) FILTER (bought > 0) AS active_customers,
    count(*) FILTER (bought > 1) AS repeat_customers
FROM per_customer
GROUP BY ALL
