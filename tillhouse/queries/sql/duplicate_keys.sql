WITH keyed AS (
    SELECT 'products' AS entity, product_id AS natural_key, feed_seq,
        dense_rank() OVER (
            ORDER BY product_name, category, subcategory, unit_price, unit_cost, supplier_lead_time_days
        ) AS version
    FROM raw_products
    UNION ALL
    SELECT 'customers', customer_id, feed_seq,
        dense_rank() OVER (
            ORDER BY first_name, last_name, email, age, income_bracket, region, acquisition_channel,
                acquisition_date, loyalty_tier
        )
    FROM raw_customers
)
SELECT
    entity, natural_key,
    count(*) AS row_count,
    count(DISTINCT feed_seq) AS deliveries,
    count(DISTINCT version) AS versions,
    count(DISTINCT version) > 1 AS is_conflicting,
    min(feed_seq) AS kept_feed_seq
FROM keyed
WHERE natural_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
