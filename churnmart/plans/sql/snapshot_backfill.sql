SELECT extract_date AS as_of_date, unnest(cleaned) FROM ${standing_messages}
