"""Iterative graph algorithms built from joins and aggregations over (`src`, `dst`) edge tables."""
