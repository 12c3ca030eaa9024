"""Builders for scalar and aggregate Spark SQL expressions.

Each function takes column names or SQL expressions as strings and returns a SQL string for ``selectExpr``, ``where``
or ``named``. This lets rules be declared as constants before a session exists, and a projection of twenty parsed
columns needs one JVM call instead of several thousand.
"""
