"""Column expressions: wall-clock arithmetic, numeric guards and unit conversions."""
