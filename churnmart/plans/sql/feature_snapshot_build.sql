SELECT DATE '2025-01-31' AS as_of_date, * FROM ${wide_rows}
