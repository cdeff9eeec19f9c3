-- The last sound message of every month and customer.
FROM ${cleaned_messages}
WHERE is_sound
QUALIFY row_number() OVER (PARTITION BY extract_date, customer_id ORDER BY src_pos DESC) = 1
