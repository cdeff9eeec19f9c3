-- One row per snapshot row and feature, with the bin of its value.
FROM (
    SELECT * REPLACE (
        senior_citizen::VARCHAR AS senior_citizen,
        (floor(tenure / 12) + 0.0)::VARCHAR AS tenure,
        (floor(monthly_charges / 10) + 0.0)::VARCHAR AS monthly_charges,
        (floor(total_charges / 500) + 0.0)::VARCHAR AS total_charges
    )
    FROM ${finite_snapshots}
) UNPIVOT INCLUDE NULLS (bin FOR feature IN (COLUMNS(* EXCLUDE (as_of_date, customer_id, churn))))
