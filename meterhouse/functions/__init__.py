"""Column expressions for timestamps, measures and JSON payloads, using only Spark built-in functions."""
