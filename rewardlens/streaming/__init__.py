"""Continuous forms of the reports and of log ingestion (Structured Streaming)."""
