"""Transform raw feeds into clean tables and the star schema, with data quality checks at each step."""
