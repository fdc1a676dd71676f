"""Column expressions: text, numbers, timestamps, search patterns, lexemes and distances."""
