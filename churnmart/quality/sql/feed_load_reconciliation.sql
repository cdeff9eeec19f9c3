WITH deliveries AS (
    SELECT extract_date, count(*) AS delivered FROM extract_feed GROUP BY ALL
), judged AS (
    SELECT *, message_id IN (SELECT message_id FROM ${standing_messages}) AS stands
    FROM ${cleaned_messages}
)
SELECT
    extract_date,
    delivered,
    delivered - count(*) AS copies,
    count(*) FILTER (NOT is_sound) AS unsound,
    count(*) FILTER (is_sound AND NOT stands) AS superseded,
    count(*) FILTER (stands) AS loaded,
    count(*) FILTER (stands AND is_late) AS loaded_late,
    count(*) FILTER (stands AND churn = 1) AS loaded_churned
FROM judged JOIN deliveries USING (extract_date)
GROUP BY extract_date, delivered
