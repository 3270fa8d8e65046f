SELECT * FROM point_in_time_features
WHERE cutoff_date = date_trunc('quarter', cutoff_date) AND cutoff_date BETWEEN '2024-04-01' AND '2025-10-01'
