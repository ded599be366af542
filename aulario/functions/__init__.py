"""Column expressions for text, scores, times and JSON."""
