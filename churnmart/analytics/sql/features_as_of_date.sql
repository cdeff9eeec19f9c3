SELECT *, (DATE '2024-09-15' - as_of_date)::INT AS age_days
FROM customer_features_snapshot
WHERE as_of_date <= DATE '2024-09-15'
QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY customer_id)
