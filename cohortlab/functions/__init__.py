"""Column expressions: message parsing, flags, bands, day spans and rounding."""
