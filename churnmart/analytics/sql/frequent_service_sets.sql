WITH RECURSIVE used AS (
    FROM customer_features_snapshot WHERE churn IN (0, 1)
), held AS (
    SELECT as_of_date, customer_id, churn, service
    FROM used UNPIVOT (
        answer FOR service IN (
            phone_service, multiple_lines, online_security, online_backup, device_protection,
            tech_support, streaming_tv, streaming_movies
        )
    )
    WHERE answer = 'Yes'
), service_sets AS (
    SELECT *, service AS services, 1 AS set_size FROM held
    UNION ALL
    SELECT held.*, services || ',' || held.service, set_size + 1
    FROM service_sets JOIN held USING (as_of_date, customer_id)
    WHERE held.service > service_sets.service
)
SELECT
    services,
    set_size,
    count(*) AS holders,
    count(*) / (SELECT count(*) FROM used) AS support,
    avg(churn) AS churn_rate
FROM service_sets
GROUP BY services, set_size
HAVING 50 * count(*) >= (SELECT count(*) FROM used)
