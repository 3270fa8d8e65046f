SELECT * EXCLUDE (is_pareto_point) FROM pareto_curve WHERE is_pareto_point
