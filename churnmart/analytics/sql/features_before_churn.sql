SELECT
    event.customer_id,
    event.as_of_date AS churn_date,
    known.as_of_date AS feature_date,
    known.* EXCLUDE (as_of_date, customer_id, churn)
FROM customer_features_snapshot AS event
ASOF LEFT JOIN customer_features_snapshot AS known
    ON known.customer_id = event.customer_id AND known.as_of_date <= event.as_of_date - 90
WHERE event.churn = 1
