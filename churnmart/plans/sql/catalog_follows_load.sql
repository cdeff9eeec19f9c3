WITH incoming AS ${loadable_extract}, seen AS (
    SELECT [1] AS stages, 'dw' AS schema_name, NULL::DATE AS as_of_date, contract, churn, monthly_charges
    FROM ${wide_rows}
    UNION ALL SELECT [2, 3], 'dw', NULL, contract, churn, monthly_charges FROM incoming
    UNION ALL SELECT [3], 'fs', DATE '2025-02-28', contract, churn, monthly_charges FROM incoming
    UNION ALL
    SELECT if(as_of_date = DATE '2025-02-28', [1, 2], [1, 2, 3]), 'fs', as_of_date, contract, churn, monthly_charges
    FROM customer_features_snapshot
)
SELECT
    stage,
    schema_name,
    as_of_date,
    contract,
    count(*) AS customers,
    count(*) FILTER (churn = 1) AS churned,
    coalesce(sum(monthly_charges) FILTER (isfinite(monthly_charges)), 0) AS monthly_revenue
FROM (SELECT unnest(stages) AS stage, * FROM seen)
GROUP BY ALL
