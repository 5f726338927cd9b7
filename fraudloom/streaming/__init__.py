"""Structured Streaming jobs.

`ingest` writes the topic to a deduplicated transactions table, in arrival order. Downstream stages
read that table as a stream, so records are decoded and deduplicated only once regardless of how
many stages run. State is stored in RocksDB or in tables, and no stage runs Python per row.
"""
