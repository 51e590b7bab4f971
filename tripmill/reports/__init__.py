"""Analytical queries on trips and revenue, parameterized by date, zone and threshold."""
