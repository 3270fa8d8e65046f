SELECT *, concat(r_score, f_score, m_score) AS rfm_combined
FROM (
    SELECT
        *,
        (ntile(5) OVER (ORDER BY recency_days DESC, customer_id))::INT AS r_score,
        (ntile(5) OVER (ORDER BY frequency, customer_id))::INT AS f_score,
        (ntile(5) OVER (ORDER BY monetary_value, customer_id))::INT AS m_score
    FROM (
        SELECT
            customer_id,
            round(epoch(TIMESTAMP '2025-12-31' - max(order_timestamp)) / 86400)::INT AS recency_days,
            count(*) AS frequency,
            sum(revenue)::DECIMAL(18, 2) AS monetary_value,
            sum(profit)::DECIMAL(18, 2) AS total_gross_margin
        FROM described_orders
        WHERE is_completed
        GROUP BY ALL
    )
)
