"""Near-duplicate detection: similarity sketches, LSH banding and exact verification."""
