"""Column expressions: payload decoding and parsing, level tests, message text, line templates."""
