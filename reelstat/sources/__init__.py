"""Readers for the application's inputs: parquet tables, CSV exports, text."""
