"""Data quality reports for incoming data and stored tables."""
