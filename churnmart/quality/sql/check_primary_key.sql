WITH keys AS (
    SELECT 'fact' AS target, NULL::DATE AS as_of_date, customer_id FROM fact_customer_churn
    UNION ALL SELECT 'fact', NULL, customer_id FROM fact_staging
    UNION ALL
    SELECT 'snapshot', extract_date, if(customerid IN ${missing_tokens}, NULL, customerid)
    FROM extract_feed
)
SELECT *, if(customer_id IS NULL, 'null_key', 'repeated') AS reason, count(*) AS row_count
FROM keys
GROUP BY ALL
HAVING customer_id IS NULL OR count(*) > 1
