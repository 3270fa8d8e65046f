WITH purchases AS (
    SELECT customer_id, full_date, min(full_date) OVER (PARTITION BY customer_id) AS began
    FROM described_orders
    WHERE is_completed
), cells AS (
    SELECT
        strftime(began, '%Y-%m') AS cohort_month,
        date_diff('month', date_trunc('month', began), date_trunc('month', full_date))::INT AS month_number,
        count(DISTINCT customer_id) AS active_customers
    FROM purchases
    GROUP BY ALL
)
SELECT
    cohort_month, initial_cohort_size, month_number, active_customers,
    round((100 * active_customers / nullif(initial_cohort_size, 0))::DECIMAL(28, 10), 2)::DOUBLE AS retention_rate_pct
FROM cells
JOIN (SELECT cohort_month, active_customers AS initial_cohort_size FROM cells WHERE month_number = 0) USING (cohort_month)
WHERE month_number <= 12
