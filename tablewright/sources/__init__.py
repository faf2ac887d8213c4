"""Readers and writers for text, CSV, JSON and Parquet, and job output directory management."""
