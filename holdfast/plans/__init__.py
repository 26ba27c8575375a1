"""Retention analysis jobs, implemented as functions over DataFrames and output directories."""
