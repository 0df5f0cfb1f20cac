"""Ingestion, delay calculations and standalone reports for the flights feed."""
