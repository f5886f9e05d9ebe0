"""Column expressions for URLs, numbers, text and vectors."""
