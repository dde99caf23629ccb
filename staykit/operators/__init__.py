"""Analytic and ingest operators: DataFrames in, DataFrame out."""
