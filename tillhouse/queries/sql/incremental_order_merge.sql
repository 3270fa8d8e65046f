SELECT
    order_id, customer_id, order_timestamp, channel_key, order_status, is_returned, gross_amount, discount_amount,
    net_amount, cogs_amount, gross_margin, item_count, first_batch, last_batch
FROM described_orders
JOIN (
    SELECT order_id, min(batch_quarter) AS first_batch, max(batch_quarter) AS last_batch
    FROM loaded_lines JOIN line_batches USING (feed_seq)
    GROUP BY ALL
) USING (order_id)
