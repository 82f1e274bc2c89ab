"""Structured Streaming ingestion of landing archives and running totals."""
