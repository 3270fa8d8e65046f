-- Each customer's first row with tidy text, a whole age and a typed date, before validation.
WITH first_rows AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age) FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed_seq) = 1
)
SELECT
    customer_id, feed_seq,
    regexp_replace(
        COLUMNS('^(first_name|last_name|email|region|acquisition_channel|loyalty_tier)$'),
        '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
    ),
    try_cast(trunc(coalesce(age, (SELECT median(age) FROM first_rows))) AS INT) AS age,
    coalesce(income_bracket, 'Unknown') AS income_bracket,
    CASE WHEN regexp_full_match(acquisition_date, '\d{4}-\d\d-\d\d') AND acquisition_date NOT LIKE '0000%'
        THEN try_cast(acquisition_date AS DATE) END AS acquisition_date
FROM first_rows
