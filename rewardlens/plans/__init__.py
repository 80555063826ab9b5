"""End-to-end jobs: load, reports, ingest and the runnable per-query jobs."""
