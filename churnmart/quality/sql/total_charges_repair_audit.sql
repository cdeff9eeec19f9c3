SELECT
    extract_date,
    total_source,
    count(*) AS messages,
    count(*) FILTER (total_number IS NULL AND total_stripped NOT IN ('', 'nan')) AS junk_totals,
    coalesce(sum(total_number) FILTER (isfinite(total_number)), 0) AS raw_sum,
    coalesce(sum(total_charges) FILTER (isfinite(total_charges)), 0) AS cleaned_sum
FROM ${cleaned_messages}
GROUP BY ALL
