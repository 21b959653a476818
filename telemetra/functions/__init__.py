"""Column expressions and small Python helpers used inside Spark tasks."""
