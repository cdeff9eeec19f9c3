-- Each customer's first sound record of the archived CSV files.
FROM ${cleaned_records}
WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_pos) = 1
