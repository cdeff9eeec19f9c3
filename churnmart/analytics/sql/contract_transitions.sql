SELECT
    origin.contract AS from_contract,
    successor.contract AS to_contract,
    successor.customer_id IS NULL AS gone,
    count(*) AS transitions,
    transitions / sum(transitions) OVER (PARTITION BY from_contract) AS share
FROM customer_features_snapshot AS origin
JOIN ${stored_dates} USING (as_of_date)
LEFT JOIN customer_features_snapshot AS successor
    ON successor.customer_id = origin.customer_id AND successor.as_of_date = date_after
WHERE date_after IS NOT NULL
GROUP BY from_contract, to_contract, gone
