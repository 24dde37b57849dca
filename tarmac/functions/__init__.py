"""Column expressions: payload fields, validity checks, time text, jitter, window sizes."""
