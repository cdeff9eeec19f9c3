SELECT
    file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY src_pos) AS record_no,
    unnest(struct_update(cleaned, churn := churn_text, total_charges := total_text))
FROM ${cleaned_records}
