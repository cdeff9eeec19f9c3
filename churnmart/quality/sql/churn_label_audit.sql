SELECT
    extract_date,
    coalesce(churn_text, '') AS raw_label,
    churn,
    coalesce(lower(churn_stripped) IN ('yes', 'no'), false) AS recognised,
    count(*) AS messages
FROM ${cleaned_messages}
GROUP BY ALL
