"""Parquet tables and views in the Spark catalog, and their incremental write strategies."""
