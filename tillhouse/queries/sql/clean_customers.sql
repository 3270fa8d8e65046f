SELECT
    customer_id, feed_seq, first_name, last_name, lower(email) AS email, age,
    CASE WHEN age > 65 THEN '65+' WHEN age > 50 THEN '51-65' WHEN age > 35 THEN '36-50'
        WHEN age > 25 THEN '26-35' ELSE '18-25' END AS age_group,
    income_bracket, region, acquisition_channel, acquisition_date, loyalty_tier
FROM standardized_customers
WHERE COLUMNS(*) IS NOT NULL AND age BETWEEN 18 AND 100 AND email LIKE '%@%'
