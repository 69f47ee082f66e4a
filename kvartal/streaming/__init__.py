"""Structured Streaming versions of the listing counters and the ingest job."""
