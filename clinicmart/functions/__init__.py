"""Column expressions for text, dates and category coding, using only built-in Spark functions."""
