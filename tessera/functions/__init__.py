"""Column -> Column helpers built from Spark's native expressions."""
