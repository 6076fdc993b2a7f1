"""Structured Streaming tables with exactly-once updates and support for arbitrarily late data."""
