"""Readers for landed Parquet, JSON, CSV and HTML, and writers for tables, files and databases."""
