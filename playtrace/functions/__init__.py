"""Column expressions for strict string parsing, UTC date/time arithmetic and CSV parsing."""
