"""Artist tables, reach metrics and the collaboration graph."""
