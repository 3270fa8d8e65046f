SELECT
    customer_id, feature_name AS input_name,
    if(min(filled) OVER input = max(filled) OVER input, 0, (filled - avg(filled) OVER input) / stddev_pop(filled) OVER input)
        AS input_value
FROM (SELECT *, coalesce(number, median(number) OVER (PARTITION BY feature_name), 0) AS filled FROM input_values)
WINDOW input AS (PARTITION BY feature_name)
UNION ALL
SELECT customer_id, feature_name || '=' || match_value, 1
FROM input_levels
QUALIFY match_value > min(match_value) OVER (PARTITION BY feature_name)
