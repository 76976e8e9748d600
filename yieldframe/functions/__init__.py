"""Column expressions: text parsing, numeric helpers and climate formulas."""
