"""Column expressions: JSON line checks and parsing, ISO instants, token redaction, local time."""
