"""Fraud risk analysis by category, country, merchant, device and report type."""
