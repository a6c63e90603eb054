"""Structured Streaming jobs that keep normalized encounters, daily counts, alerts and the cohort current."""
