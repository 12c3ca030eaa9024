"""Predefined queries over a store. Each takes ``(spark, store_dir)`` and returns a DataFrame.

Queries never modify the store. Those that write take an optional output directory, which defaults to a new
subdirectory of the shared directory.
"""
