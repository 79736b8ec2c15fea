"""Column expressions for sample parsing, paths, time arithmetic and shared aggregates."""
