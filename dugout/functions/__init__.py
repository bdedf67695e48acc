"""Column expressions: lenient parsing, guarded ratios, units, compass and clock text."""
