"""Batch analyses that take the input tables as DataFrames and return a result DataFrame."""
