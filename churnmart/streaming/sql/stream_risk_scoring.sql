WITH subjects AS (SELECT *, message_id AS subject FROM ${cleaned_messages} WHERE is_sound)
SELECT message_id, extract_date, customer_id, model_version, points, risk
FROM ${scored_rows}
WHERE is_current
