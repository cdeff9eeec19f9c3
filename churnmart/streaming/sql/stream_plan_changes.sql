SELECT
    customer_id,
    extract_date,
    column_name,
    lag(extract_date) OVER history AS previous_date,
    lag(new_value) OVER history AS old_value,
    new_value
FROM (
    SELECT customer_id, extract_date, contract, payment_method, internet_service
    FROM ${standing_messages}
) UNPIVOT (new_value FOR column_name IN (contract, payment_method, internet_service))
WINDOW history AS (PARTITION BY customer_id, column_name ORDER BY extract_date)
QUALIFY old_value <> new_value
