"""End-to-end jobs composed of sources, models, table writers and data quality checks."""
