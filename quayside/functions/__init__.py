"""Column expressions for dates, labels, numbers and text, using only built-in Spark functions."""
