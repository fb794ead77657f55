"""Table-level operators built from Spark DataFrame operations."""
