SELECT
    customer_id,
    contract,
    row_number() OVER (PARTITION BY contract ORDER BY risk * monthly_charges DESC, customer_id)
        AS call_rank,
    monthly_charges,
    risk,
    risk * monthly_charges AS revenue_at_risk
FROM ${scored_snapshots}
WHERE is_current
    AND as_of_date = (SELECT max(as_of_date) FROM customer_features_snapshot)
    AND churn IS DISTINCT FROM 1
    AND monthly_charges > 0
QUALIFY call_rank <= ceil(count(*) OVER (PARTITION BY contract) / 20)
