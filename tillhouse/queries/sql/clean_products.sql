SELECT
    *,
    (unit_price - unit_cost)::DECIMAL(12, 2) AS standard_margin,
    round(((unit_price - unit_cost) / unit_price)::DECIMAL(28, 12), 4)::DECIMAL(6, 4) AS standard_margin_rate
FROM standardized_products
WHERE unit_cost > 0 AND unit_cost <= unit_price
    AND product_name IS NOT NULL AND category IS NOT NULL AND subcategory IS NOT NULL
