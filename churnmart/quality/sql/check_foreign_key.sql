WITH children AS (
    UNPIVOT (SELECT staging_id, COLUMNS('customer_id|_sk$')::VARCHAR FROM fact_staging)
    ON COLUMNS(* EXCLUDE (staging_id)) INTO NAME column_name VALUE orphan_value
), parents AS (
    SELECT 'customer_id' AS column_name, customer_id AS orphan_value FROM dim_customer
    UNION ALL SELECT dimension || '_sk', sk::VARCHAR FROM ${stored_members}
)
SELECT staging_id, column_name, 'dim_' || column_name[:-4] AS parent_table, orphan_value
FROM children ANTI JOIN parents USING (column_name, orphan_value)
