"""Transformations and aggregations of telemetry DataFrames."""
