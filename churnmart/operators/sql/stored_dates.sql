-- The feature store's dates, each with the one before and the one after.
SELECT as_of_date, lag(as_of_date) OVER dates AS date_before, lead(as_of_date) OVER dates AS date_after
FROM (SELECT DISTINCT as_of_date FROM customer_features_snapshot)
WINDOW dates AS (ORDER BY as_of_date)
