WITH counts AS (
    SELECT
        'products' AS entity, count(*) AS initial_rows, (SELECT count(*) FROM clean_products) AS cleaned_rows,
        count(product_id) - count(DISTINCT product_id) AS duplicates_removed
    FROM raw_products
    UNION ALL BY NAME
    SELECT
        'customers' AS entity, count(*) AS initial_rows, (SELECT count(*) FROM clean_customers) AS cleaned_rows,
        count(customer_id) - count(DISTINCT customer_id) AS duplicates_removed,
        count(*) FILTER (age IS NULL OR isnan(age)) AS missing_ages
    FROM raw_customers
    UNION ALL BY NAME
    SELECT
        'orders' AS entity, (SELECT count(*) FROM raw_orders) AS initial_rows, count(*) AS cleaned_rows,
        (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM distinct_order_lines) AS duplicates_removed,
        count(*) FILTER (order_status = 'Completed') AS completed_lines,
        count(*) FILTER (order_status = 'Returned') AS returned_lines,
        count(*) FILTER (order_status = 'Cancelled') AS cancelled_lines,
        count(*) - (SELECT count(*) FROM analytical_mart) AS orphan_lines
    FROM priced_order_lines
)
SELECT
    entity, initial_rows, cleaned_rows, duplicates_removed,
    initial_rows - duplicates_removed - cleaned_rows AS quarantined_rows,
    missing_ages, completed_lines, returned_lines, cancelled_lines, orphan_lines
FROM counts
