"""Declarative data quality checks, schema contracts, and row reconciliation reports."""
