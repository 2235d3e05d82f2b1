"""Batch jobs, grouped by subject area. Each takes a Spark session and a table source and returns a DataFrame."""
