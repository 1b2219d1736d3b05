"""Column expressions: parameter lookup, page paths, rounding, money and text."""
