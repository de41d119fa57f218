"""Transformations that take one or more DataFrames and return a DataFrame."""
