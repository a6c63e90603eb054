"""DataFrame operators: cohort selection, interval and as-of joins, checks, profiles and reports."""
