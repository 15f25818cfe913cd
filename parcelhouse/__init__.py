"""Parcel-shipping analytics on Apache Spark: ingestion, warehouse, features, quality checks and streaming."""
