WITH snapshots AS ${finite_snapshots}, checks AS (
    SELECT
        later.customer_id,
        later.as_of_date,
        unnest(['gap', 'tenure_fell', 'total_fell', 'back_after_churn']) AS finding,
        earlier.as_of_date AS previous_date,
        unnest([
            earlier.as_of_date < date_before,
            later.tenure < earlier.tenure,
            later.total_charges < earlier.total_charges,
            earlier.churn = 1
        ]) AS applies
    FROM snapshots AS later
    JOIN ${stored_dates} USING (as_of_date)
    ASOF JOIN snapshots AS earlier
        ON earlier.customer_id = later.customer_id AND earlier.as_of_date < later.as_of_date
)
SELECT * EXCLUDE (applies) FROM checks WHERE applies
