-- Each product's first row with tidy text and a whole lead time, before validation.
WITH first_rows AS (
    SELECT * FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_seq) = 1
), stripped AS (
    SELECT
        product_id, feed_seq, unit_price, unit_cost,
        regexp_replace(COLUMNS('^(product_name|category|subcategory)$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        if(try_cast(trunc(supplier_lead_time_days) AS INT) IS NULL, NULL, supplier_lead_time_days) AS lead_time
    FROM first_rows
)
SELECT
    product_id, feed_seq, product_name,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(category, ' ')], ' ') AS category,
    subcategory, unit_price, unit_cost,
    trunc(coalesce(lead_time, median(lead_time) OVER (PARTITION BY subcategory), 5))::INT AS supplier_lead_time_days
FROM stripped
