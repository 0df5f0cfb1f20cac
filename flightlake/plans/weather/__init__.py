"""Weather documents: polling, ingestion, retention and reports."""
