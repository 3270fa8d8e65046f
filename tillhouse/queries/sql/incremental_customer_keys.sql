WITH arrivals AS (
    SELECT customer_id, feed_seq, year(received_at) || '-Q' || quarter(received_at) AS batch
    FROM raw_customers
    WHERE customer_id IS NOT NULL
)
SELECT
    customer_id,
    row_number() OVER (ORDER BY min(batch), first(feed_seq ORDER BY batch, feed_seq)) AS customer_key,
    min(batch) AS first_batch,
    max(batch) AS last_batch,
    count(DISTINCT feed_seq) AS deliveries
FROM arrivals
GROUP BY customer_id
