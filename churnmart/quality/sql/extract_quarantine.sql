WITH raw AS (FROM subscriber_extract), judged AS (
    SELECT
        src_pos, tenure, senior_citizen, monthly_charges,
        is_sound AND src_pos > min(src_pos) FILTER (is_sound) OVER (PARTITION BY customer_id) AS is_repeat
    FROM ${cleaned_extract}
)
SELECT
    src_pos,
    column_name,
    CASE
        WHEN column_name IN ('gender', 'partner', 'dependents', 'total_charges', 'churn') THEN NULL
        WHEN column_name = 'tenure' THEN if(is_missing OR tenure IS NOT NULL, NULL, 'not_whole')
        WHEN column_name = 'senior_citizen'
            THEN if(is_missing OR senior_citizen IS NOT NULL, NULL, 'not_whole')
        WHEN column_name = 'monthly_charges'
            THEN if(is_missing OR monthly_charges IS NOT NULL, NULL, 'not_number')
        WHEN is_missing THEN 'missing'
        WHEN column_name = 'customer_id' AND is_repeat THEN 'repeated'
    END AS reason,
    raw_value
FROM ${raw_fields} JOIN judged USING (src_pos)
WHERE reason IS NOT NULL
