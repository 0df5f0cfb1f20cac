"""Spark jobs that load, validate, enrich and analyse flight-delay data."""
