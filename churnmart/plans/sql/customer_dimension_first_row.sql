SELECT customer_id, message_id, gender, senior_citizen, partner, dependents
FROM ${cleaned_messages}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_pos) = 1
