"""Scalar expression builders that take and return Spark SQL strings.

SQL strings are the only form that works everywhere these are needed: in ``selectExpr``, ``where``
and ``F.expr``, and in catalog view definitions, which cannot be created from a DataFrame.
All expressions use only built-in functions and are independent of the session time zone.
"""
