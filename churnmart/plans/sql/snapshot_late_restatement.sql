WITH published AS (
    SELECT extract_date, customer_id, cleaned AS before
    FROM ${cleaned_messages}
    WHERE is_sound AND NOT is_late
    QUALIFY row_number() OVER (PARTITION BY extract_date, customer_id ORDER BY src_pos DESC) = 1
), pairs AS (
    SELECT extract_date, customer_id, message_id, before, cleaned AS after
    FROM ${standing_messages} LEFT JOIN published USING (extract_date, customer_id)
)
SELECT
    extract_date AS as_of_date,
    customer_id,
    if(before IS NULL, 'added', 'changed') AS change_type,
    message_id,
    before.churn AS old_churn,
    after.churn AS new_churn,
    before.monthly_charges AS old_monthly_charges,
    after.monthly_charges AS new_monthly_charges
FROM ${differing_columns}
WHERE before IS NULL OR len(differing) > 0
