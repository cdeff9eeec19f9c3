-- Each customer's first sound row of the full extract.
FROM ${cleaned_extract}
WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_pos) = 1
