"""Incrementally ingest newly landed files into the data lake tables."""
