"""Data quality validation and consistency checks for stored documents."""
