"""Generic DataFrame transformations. They take column names as arguments and contain no taxi-specific logic."""
