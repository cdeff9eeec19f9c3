-- Every snapshot row under every model version.
WITH subjects AS (SELECT *, as_of_date || customer_id AS subject FROM ${finite_snapshots})
FROM ${scored_rows}
