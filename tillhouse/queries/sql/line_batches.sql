-- The quarter in which each distinct line first arrived.
SELECT feed_seq, year(received_at) || '-Q' || quarter(received_at) AS batch_quarter FROM distinct_order_lines
