WITH counts AS (
    UNPIVOT (
        SELECT 'subscriber_extract' AS table_name, count(*) AS row_count, count(COLUMNS([
            'customer_id', 'contract', 'paperless_billing', 'payment_method', 'internet_service',
            'phone_service', 'multiple_lines', 'online_security', 'online_backup',
            'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies'
        ]))
        FROM ${cleaned_extract}
        UNION ALL BY NAME
        SELECT 'fact_staging' AS table_name, count(*) AS row_count, count(COLUMNS('customer_id|_sk$'))
        FROM fact_staging
        UNION ALL BY NAME
        SELECT
            'customer_features_snapshot' AS table_name,
            count(*) AS row_count,
            count(COLUMNS(['as_of_date', 'customer_id']))
        FROM customer_features_snapshot
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, null_count = 0 AS passed
FROM counts
