"""Column expressions: strict parsing, sentinel handling, age and time arithmetic, keyword matching."""
