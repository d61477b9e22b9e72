"""Ingest deliveries of many small CSV files, each with its own column order and year coverage."""
