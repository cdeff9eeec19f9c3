WITH charges AS (
    SELECT
        as_of_date, date_after, customer_id,
        coalesce(monthly_charges, 0) AS charge,
        as_of_date = min(as_of_date) OVER (PARTITION BY customer_id) AS is_first
    FROM ${finite_snapshots} JOIN ${stored_dates} USING (as_of_date)
), compared AS (
    FROM (SELECT as_of_date, customer_id, is_first, charge FROM charges)
    FULL JOIN (SELECT date_after AS as_of_date, customer_id, charge AS charge_before FROM charges)
        USING (as_of_date, customer_id)
)
SELECT
    as_of_date,
    CASE
        WHEN charge IS NULL THEN 'lost'
        WHEN is_first THEN 'new'
        WHEN charge_before IS NULL THEN 'returned'
        WHEN charge > charge_before THEN 'raised'
        WHEN charge < charge_before THEN 'lowered'
        ELSE 'steady'
    END AS movement,
    count(*) AS customers,
    coalesce(sum(charge_before), 0) AS revenue_before,
    coalesce(sum(charge), 0) AS revenue_after
FROM compared
WHERE as_of_date > (SELECT min(as_of_date) FROM charges)
GROUP BY ALL
