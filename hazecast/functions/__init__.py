"""Column expressions. Each takes column names and returns a Column built from Spark built-ins."""
