-- Each combination of the twelve feed fields once, with its time parsed, before validation.
SELECT
    *,
    CASE WHEN regexp_full_match(order_timestamp, '\d{4}(-\d\d-|/\d\d/)\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND order_timestamp NOT LIKE '0000%'
        THEN try_strptime(order_timestamp, ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S']) END AS ordered_at
FROM (
    SELECT min(feed_seq) AS feed_seq, * EXCLUDE (feed_seq, received_at), min(received_at) AS received_at
    FROM raw_orders
    GROUP BY ALL
)
