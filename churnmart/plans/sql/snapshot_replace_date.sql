WITH span AS (SELECT min(as_of_date) AS earliest, max(as_of_date) AS latest FROM customer_features_snapshot)
FROM customer_features_snapshot
WHERE as_of_date > (SELECT earliest FROM span) AND as_of_date < (SELECT latest FROM span)
UNION ALL
SELECT (SELECT latest FROM span), * FROM ${wide_rows} WHERE (SELECT earliest < latest FROM span)
