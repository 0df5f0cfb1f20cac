"""Data quality checks. Each returns its findings as rows without modifying the input data."""
