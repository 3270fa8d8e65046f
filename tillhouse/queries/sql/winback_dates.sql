-- The midnights at which a customer's latest purchase is at least 45 and under 46 days old.
WITH purchases AS (
    SELECT DISTINCT customer_id, order_timestamp FROM clean_order_lines WHERE order_status = 'Completed'
), nights AS (
    SELECT DISTINCT customer_id, (order_timestamp::DATE + unnest([45, 46]))::TIMESTAMP AS midnight FROM purchases
)
SELECT nights.customer_id, midnight
FROM nights
ASOF JOIN purchases ON nights.customer_id = purchases.customer_id AND midnight >= order_timestamp
WHERE floor(epoch(midnight - order_timestamp) / 86400) = 45 AND year(midnight) IN (2024, 2025)
