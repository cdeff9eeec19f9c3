SELECT
    contract,
    tenure,
    count(*) AS at_risk,
    count(*) FILTER (churn = 1) AS churned,
    churned / at_risk AS hazard,
    product(1 - hazard) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM customer_features_snapshot
WHERE churn IN (0, 1) AND tenure >= 0
GROUP BY contract, tenure
