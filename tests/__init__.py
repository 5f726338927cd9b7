"""Tests for the library. `TEST_DATA_DIR` points to the directory containing the sample tables."""
