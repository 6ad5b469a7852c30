"""Column expressions and executor-side array helpers for Arrow batches."""
