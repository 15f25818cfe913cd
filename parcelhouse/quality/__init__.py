"""Declarative data quality checks, freshness and integrity reports, and raw table profiling."""
