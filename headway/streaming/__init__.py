"""Structured Streaming jobs: the live route-delay table, day completion, and archive ingest."""
