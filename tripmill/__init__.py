"""Restartable PySpark ELT jobs, data quality checks and analytics for taxi trips."""

__version__ = "0.1.0"
