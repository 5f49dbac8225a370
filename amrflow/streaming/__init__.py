"""Structured Streaming ingest: gene-hit rows into the presence table, job-log status upserts."""
