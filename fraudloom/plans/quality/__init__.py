"""Data quality gates that block invalid data, and audits that diagnose it."""
