SELECT * EXCLUDE (cutoff_date) FROM feature_backfill WHERE cutoff_date = '2025-10-01'
