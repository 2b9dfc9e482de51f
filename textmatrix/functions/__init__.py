"""Column expressions and small helpers for Arrow batches."""
