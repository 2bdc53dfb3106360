"""Incremental cleaning of count lines as they arrive."""
