"""Reading, normalizing and exporting the raw clinical tables."""
