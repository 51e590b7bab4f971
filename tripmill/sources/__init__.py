"""Readers and writers for data outside the warehouse: monthly landing files, CSV exports and databases."""
