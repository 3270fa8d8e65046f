-- The model inputs and the label of each customer at each of their cutoffs.
WITH observed AS (
    SELECT line.*, category, cutoff, order_status = 'Completed' AS is_completed
    FROM priced_order_lines AS line
    JOIN (
        SELECT customer_id, unnest(generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2025-10-01', INTERVAL 3 MONTH))
        FROM clean_order_lines
        UNION FROM winback_dates
    ) AS cutoffs (customer_id, cutoff) USING (customer_id)
    LEFT JOIN clean_products USING (product_id)
), history AS (
    SELECT * FROM observed WHERE order_timestamp <= cutoff
), everything AS (
    SELECT
        cutoff, customer_id,
        count(*) FILTER (is_return) / count(DISTINCT order_id) AS return_rate,
        count(*) FILTER (order_status = 'Cancelled') / count(DISTINCT order_id) AS cancellation_rate,
        count(DISTINCT order_id) FILTER (is_completed AND order_timestamp >= cutoff - INTERVAL 30 DAYS) AS orders_last_30d,
        count(DISTINCT order_id) FILTER (is_completed AND order_timestamp >= cutoff - INTERVAL 90 DAYS) AS orders_last_90d,
        count(DISTINCT category) AS distinct_categories
    FROM history
    GROUP BY cutoff, customer_id
), purchases AS (
    SELECT
        cutoff, customer_id,
        max(order_timestamp) AS latest, count(DISTINCT order_id) AS placed, sum(net_revenue) AS spend,
        avg(net_revenue) AS mean_line, max(net_revenue) AS largest_line, sum(realized_gross_margin) AS margin,
        sum(quantity) AS units, avg(quantity) AS mean_units, avg(discount_percent) AS mean_discount
    FROM history
    WHERE is_completed
    GROUP BY ALL
), usual_channel AS (
    SELECT DISTINCT ON (cutoff, customer_id) cutoff, customer_id, channel
    FROM (SELECT cutoff, customer_id, channel, count(*) AS uses FROM history WHERE channel IS NOT NULL GROUP BY ALL)
    ORDER BY uses DESC, channel
), usual_payment AS (
    SELECT DISTINCT ON (cutoff, customer_id) cutoff, customer_id, payment_method
    FROM (
        SELECT cutoff, customer_id, payment_method, count(*) AS uses
        FROM history WHERE payment_method IS NOT NULL GROUP BY ALL
    )
    ORDER BY uses DESC, payment_method
), came_back AS (
    SELECT DISTINCT cutoff, customer_id, 0 AS churned
    FROM observed
    WHERE is_completed AND order_timestamp > cutoff AND order_timestamp <= cutoff + INTERVAL 90 DAYS
)
SELECT
    cutoff::DATE AS cutoff_date,
    customer_id, age, income_bracket, region, acquisition_channel, acquisition_date, loyalty_tier,
    (cutoff::DATE - acquisition_date)::INT AS tenure_days,
    coalesce(epoch(cutoff - latest) / 86400, tenure_days) AS recency_days,
    coalesce(placed, 1) AS frequency,
    coalesce(spend, 0)::DECIMAL(18, 2) AS total_net_spend,
    coalesce(mean_line, 0) AS avg_order_value,
    coalesce(largest_line, 0)::DECIMAL(18, 2) AS max_order_value,
    coalesce(margin, 0)::DECIMAL(18, 2) AS total_gross_profit,
    coalesce(units, 1)::BIGINT AS total_items,
    coalesce(mean_units, 1) AS avg_items_per_order,
    coalesce(mean_discount, 0) AS avg_discount_received,
    return_rate, cancellation_rate, orders_last_30d, orders_last_90d,
    orders_last_30d / (orders_last_90d / 3 + 0.1) AS order_velocity_ratio,
    coalesce(channel, 'Web') AS primary_channel,
    coalesce(payment_method, 'Credit Card') AS primary_payment,
    distinct_categories,
    if(spend > 0, coalesce(margin, 0) / spend, 0) AS gross_margin_ratio,
    coalesce(churned, 1) AS churn_90d
FROM everything
LEFT JOIN purchases USING (cutoff, customer_id)
LEFT JOIN usual_channel USING (cutoff, customer_id)
LEFT JOIN usual_payment USING (cutoff, customer_id)
LEFT JOIN came_back USING (cutoff, customer_id)
LEFT JOIN clean_customers USING (customer_id)
