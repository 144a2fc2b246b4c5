"""Column expressions and executor-side array helpers."""
