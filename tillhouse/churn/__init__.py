"""Customer churn: point-in-time features, models, their evaluation and retention actions."""
