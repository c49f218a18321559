"""Ownership and corporate-group analytics over a company registry, on Spark DataFrames."""

__version__ = "0.1.0"
