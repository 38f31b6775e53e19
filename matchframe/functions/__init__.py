"""Column expressions: text parsing and cricket arithmetic."""
