"""Column functions: built-in Spark expressions over whole columns."""
