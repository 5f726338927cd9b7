"""Readers and writers for stored tables, landed files, topic records and scratch storage."""
