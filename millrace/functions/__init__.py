"""Column expressions for numbers, timestamps, text, deterministic random values and UDFs."""
