"""Readers and writers for Parquet, CSV, reports, runs and versioned tables."""
