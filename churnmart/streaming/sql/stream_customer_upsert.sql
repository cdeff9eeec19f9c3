SELECT extract_date, message_id, unnest(cleaned)
FROM (FROM ${standing_messages} QUALIFY extract_date = max(extract_date) OVER (PARTITION BY customer_id))
