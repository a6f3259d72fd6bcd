"""Table-level steps. Each takes a DataFrame and returns a DataFrame."""
