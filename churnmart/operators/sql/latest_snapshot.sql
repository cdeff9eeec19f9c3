-- The rows of the feature store's latest date.
FROM customer_features_snapshot
WHERE as_of_date = (SELECT max(as_of_date) FROM customer_features_snapshot)
