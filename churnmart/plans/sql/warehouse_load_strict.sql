WITH offered AS ${cleaned_extract}, incoming AS ${loadable_extract}, attempts AS (
    SELECT
        1 AS attempt,
        count(*) AS offered_rows,
        count(*) FILTER (NOT is_sound) AS unsound_rows,
        count(DISTINCT customer_id) FILTER (times > 1) AS repeated_ids
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS times FROM offered)
    UNION ALL
    SELECT 2, count(*), 0, 0 FROM incoming
), table_rows AS (
    SELECT false AS published, 'dim_customer' AS table_name FROM dim_customer
    UNION ALL SELECT false, 'fact_customer_churn' FROM fact_customer_churn
    UNION ALL SELECT false, 'dim_' || dimension FROM ${stored_members}
    UNION ALL SELECT true, unnest(['dim_customer', 'fact_customer_churn']) FROM incoming
    UNION ALL SELECT true, 'dim_' || dimension FROM ${fresh_members}
), report AS (
    SELECT
        attempt,
        unnest([
            'dim_customer', 'dim_contract', 'dim_payment_method', 'dim_internet_service',
            'dim_service_bundle', 'fact_customer_churn'
        ]) AS table_name,
        offered_rows,
        unsound_rows,
        repeated_ids,
        unsound_rows + repeated_ids = 0 AS published
    FROM attempts
)
SELECT report.*, count(table_rows.table_name) AS row_count
FROM report LEFT JOIN table_rows USING (published, table_name)
GROUP BY ALL
