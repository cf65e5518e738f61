"""Column expressions for timestamps, numbers and file paths."""
