SELECT
    strftime(midnight, '%Y%m%d')::INT AS date_key,
    midnight::DATE AS full_date,
    isodow(midnight)::INT AS day_of_week,
    dayname(midnight) AS day_name,
    day(midnight)::INT AS day_of_month,
    month(midnight)::INT AS month_number,
    monthname(midnight) AS month_name,
    quarter(midnight)::INT AS calendar_quarter,
    year(midnight)::INT AS calendar_year,
    strftime(midnight, '%Y-%m') AS year_month,
    (isodow(midnight) > 5)::INT AS is_weekend,
    (strftime(midnight, '%m-%d') >= '11-15')::INT AS is_holiday_season
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS calendar (midnight)
