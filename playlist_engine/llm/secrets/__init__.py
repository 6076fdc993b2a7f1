"""Find and redact credentials, with built-in functions only."""
