WITH judged AS (
    SELECT 'dim_product' AS table_name, 'category' AS column_name, category AS value, regexp_full_match(
        category, '[^\p{Lu}\p{Lt}\p{Ll}]*([\p{Lu}\p{Lt}]\p{Ll}*([^\p{Lu}\p{Lt}\p{Ll}]+|$))+') AS passes
    FROM dim_product
    UNION ALL SELECT 'dim_customer', 'email', email, email = lower(email) FROM dim_customer
    UNION ALL SELECT 'dim_customer', 'loyalty_tier', loyalty_tier,
        loyalty_tier IN ('Bronze', 'Silver', 'Gold', 'Platinum') FROM dim_customer
    UNION ALL SELECT 'fact_orders', 'order_status', order_status,
        order_status IN ('Completed', 'Returned', 'Cancelled') FROM fact_orders
    UNION ALL SELECT 'fact_order_items', 'order_status', order_status,
        order_status IN ('Completed', 'Returned', 'Cancelled') FROM fact_order_items
), rules (table_name, column_name, rule_name) AS (
    VALUES ('dim_product', 'category', 'title_case'), ('dim_customer', 'email', 'lower_case'),
        ('dim_customer', 'loyalty_tier', 'allowed_values'), ('fact_orders', 'order_status', 'allowed_values'),
        ('fact_order_items', 'order_status', 'allowed_values')
)
SELECT
    table_name, column_name, rule_name,
    count(passes) AS checked_rows,
    count(*) FILTER (NOT passes) AS violations,
    count(DISTINCT value) FILTER (NOT passes) AS bad_values,
    min(value) FILTER (NOT passes) AS first_bad_value
FROM rules
LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL
