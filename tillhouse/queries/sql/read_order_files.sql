SELECT
    line_id, file_name,
    field[1] AS order_id, field[2] AS customer_id, field[3] AS order_timestamp, field[4] AS channel,
    field[5] AS payment_method, field[6] AS product_id, field[7]::INT AS quantity,
    field[8]::DECIMAL(12, 2) AS unit_price, field[9]::DECIMAL(5, 4) AS discount_percent,
    field[10]::DECIMAL(12, 2) AS shipping_cost, field[11] AS order_status, field[12]::INT AS delivery_days,
    is_malformed
FROM (SELECT *, if(is_malformed, NULL, fields) AS field FROM csv_fields WHERE feed_name = 'orders' AND NOT is_skipped)
