WITH purchases AS (
    SELECT customer_id, acquisition_channel, list(DISTINCT order_timestamp ORDER BY order_timestamp) AS times
    FROM described_orders
    WHERE is_completed
    GROUP BY ALL
), members AS (
    SELECT
        unnest(['overall', 'channel']) AS scope,
        unnest(['All', acquisition_channel]) AS acquisition_channel,
        times[2]::DATE - times[1]::DATE AS repeat_day,
        coalesce(times[2]::DATE, DATE '2025-12-31') - times[1]::DATE AS last_day
    FROM purchases
), counted AS (
    SELECT
        scope, acquisition_channel, day::INT AS day_number, count(*) AS buyers,
        count(*) FILTER (last_day >= day) AS at_risk, count(*) FILTER (repeat_day = day) AS repeaters
    FROM (SELECT *, unnest(range(366)) AS day FROM members)
    GROUP BY ALL
)
SELECT
    *,
    product(1 - coalesce(repeaters / nullif(at_risk, 0), 0))
        OVER (PARTITION BY scope, acquisition_channel ORDER BY day_number) AS no_repeat_share
FROM counted
