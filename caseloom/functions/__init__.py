"""Column expressions: text, codes, time and embedded JSON."""
