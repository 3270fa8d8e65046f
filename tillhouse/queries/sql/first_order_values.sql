SELECT customer_id, order_id, order_timestamp, net_amount AS first_order_value
FROM described_orders
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_timestamp) = 1 AND is_completed
