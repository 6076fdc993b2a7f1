"""Data sources and sinks: input tables, the web service, files and stored tables."""
