"""Per-playlist and per-curator analytics, cleaning and comparison."""
