"""Classify document quality from text statistics, using two fixed rules and an isolation forest."""
