WITH incoming AS ${loadable_extract}, seen AS (
    SELECT [1] AS runs, 'fact_customer_churn' AS table_name, churn, monthly_charges
    FROM fact_customer_churn
    UNION ALL SELECT [2, 3], 'fact_customer_churn', churn, monthly_charges FROM incoming
    UNION ALL SELECT [3], 'customer_features_snapshot', churn, monthly_charges FROM incoming
    UNION ALL
    SELECT
        if(as_of_date = DATE '2024-12-31', [1, 2], [1, 2, 3]),
        'customer_features_snapshot', churn, monthly_charges
    FROM customer_features_snapshot
), report AS (
    SELECT run_no, unnest(['fact_customer_churn', 'customer_features_snapshot']) AS table_name
    FROM (VALUES (1), (2), (3)) AS runs (run_no)
)
SELECT
    run_no,
    report.table_name,
    count(runs) AS row_count,
    count(*) FILTER (churn = 1) AS churned,
    coalesce(sum(monthly_charges) FILTER (isfinite(monthly_charges)), 0) AS monthly_total
FROM report LEFT JOIN seen ON seen.table_name = report.table_name AND list_contains(runs, run_no)
GROUP BY ALL
