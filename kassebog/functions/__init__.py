"""Column expressions for statement values, implemented with built-in Spark functions only."""
