"""Album rankings, charts and summaries."""
