WITH files AS (
    SELECT
        file_name, usable, absent_columns,
        count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_malformed) AS malformed_lines
    FROM ${csv_lines}
    GROUP BY ALL
), records AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, customer_id) AS times FROM ${cleaned_records}
), counted AS (
    SELECT
        files.*,
        count(*) FILTER (NOT is_sound) AS unsound_records,
        count(DISTINCT customer_id) FILTER (times > 1) AS repeated_ids
    FROM files LEFT JOIN records USING (file_name)
    GROUP BY ALL
)
SELECT *, usable AND malformed_lines + unsound_records + repeated_ids = 0 AS accepted FROM counted
