SELECT row_number() OVER (ORDER BY feed_seq) AS customer_key, * EXCLUDE (feed_seq) FROM clean_customers
