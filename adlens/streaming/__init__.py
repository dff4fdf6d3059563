"""Structured Streaming ingest of delivered job rows and fetched pages."""
