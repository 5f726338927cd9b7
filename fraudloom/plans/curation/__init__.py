"""Ingest delivered source files into the curated zone."""
