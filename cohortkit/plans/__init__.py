"""Named jobs over a dataset root: each takes (spark, root) and returns a DataFrame."""
