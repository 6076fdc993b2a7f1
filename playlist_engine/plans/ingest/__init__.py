"""Fetch, validate and parse raw replies and payloads, and quarantine failures."""
