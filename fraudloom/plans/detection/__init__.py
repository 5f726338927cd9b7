"""Batch detection rules and performance evaluation of these rules and the current rule engine."""
