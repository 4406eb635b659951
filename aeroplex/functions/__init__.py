"""Column expressions: text checks, JSON records and map projection."""
