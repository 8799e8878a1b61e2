"""Analyses and jobs, organized into one package per domain.

In each package, ``queries`` provides predefined queries that take ``(spark, data_dir)``, and
``sql`` has the equivalent DuckDB SQL used as a reference in tests. The other modules take and
return DataFrames, with dates, arms and seeds as arguments.
"""
