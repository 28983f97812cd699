"""Column expressions: payload decoding, line parsing, time arithmetic, text rendering."""
