"""Column expressions: Unicode whitespace, record rules and JSON messages."""
