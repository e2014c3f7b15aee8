"""Column expressions that implement the business rules using only Spark built-in functions."""
