"""Build a catalog of album tracks from playlist ids and update a stored catalog incrementally."""
