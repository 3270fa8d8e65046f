SELECT
    customer_id,
    order_timestamp AS last_purchase_at,
    order_timestamp + INTERVAL 45 DAYS AS trigger_at,
    lead(order_timestamp) OVER (PARTITION BY customer_id ORDER BY order_timestamp) AS next_purchase_at
FROM (SELECT DISTINCT customer_id, order_timestamp FROM clean_order_lines WHERE order_status = 'Completed')
QUALIFY trigger_at <= TIMESTAMP '2026-01-01' AND (next_purchase_at IS NULL OR next_purchase_at > trigger_at)
