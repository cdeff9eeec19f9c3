SELECT DATE '2025-03-31' AS as_of_date, unnest(cleaned) FROM ${loadable_records}
