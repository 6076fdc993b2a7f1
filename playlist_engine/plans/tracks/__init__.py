"""Track popularity, trends, duplicate detection and co-occurrence."""
