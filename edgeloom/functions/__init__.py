"""Column expressions: conversions, literals, keys, S2 cells and JSON records."""
