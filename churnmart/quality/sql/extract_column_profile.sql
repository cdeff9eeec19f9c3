WITH raw AS (SELECT DISTINCT * FROM extract_feed), counts AS (
    SELECT extract_date, column_name, if(is_missing, NULL, raw_value) AS text, count(*) AS times
    FROM ${raw_fields}
    GROUP BY ALL
)
SELECT
    extract_date,
    column_name,
    sum(times)::BIGINT AS messages,
    coalesce(max(times) FILTER (text IS NULL), 0) AS missing_values,
    count(text) AS distinct_values,
    max(length(text))::INT AS max_length,
    first(text ORDER BY times DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(times) FILTER (text IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY ALL
