"""Reports and dashboard measures over the star schema."""
