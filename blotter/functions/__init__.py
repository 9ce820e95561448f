"""Column expressions: calendar helpers, lenient export-field parsing, label normalization."""
