"""Transformations that take and return DataFrames without referencing table names or paths."""
