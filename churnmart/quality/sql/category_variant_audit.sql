WITH raw AS (SELECT DISTINCT * FROM extract_feed), spellings AS (
    SELECT
        column_name,
        raw_value AS spelling,
        lower(regexp_replace(raw_value, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
            AS folded,
        count(*) AS messages
    FROM ${raw_fields}
    WHERE NOT is_missing AND column_name NOT IN (
        'customer_id', 'churn', 'tenure', 'monthly_charges', 'total_charges', 'gender',
        'senior_citizen', 'partner', 'dependents'
    )
    GROUP BY ALL
)
SELECT
    column_name,
    spelling,
    first_value(spelling) OVER (PARTITION BY column_name, folded ORDER BY messages DESC, spelling)
        AS usual_spelling,
    messages
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
