SELECT table_name, staging_id, as_of_date, customer_id, churn::INT AS churn
FROM (
    SELECT 'fact_staging' AS table_name, * FROM fact_staging
    UNION ALL BY NAME SELECT 'fact_customer_churn' AS table_name, * FROM fact_customer_churn
    UNION ALL BY NAME SELECT 'customer_features_snapshot' AS table_name, * FROM customer_features_snapshot
)
WHERE churn NOT IN (0, 1)
