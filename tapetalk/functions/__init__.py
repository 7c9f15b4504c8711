"""Column expressions: time, numbers, text and display bands."""
