"""Column expressions for dirty text, numbers, dates and CSV lines. None of them is a UDF."""
