WITH deliveries AS (SELECT message_id, count(*) AS times FROM extract_feed GROUP BY ALL)
SELECT
    received_at::DATE AS received_day,
    sum(times)::BIGINT AS delivered,
    count(*) AS messages,
    count(*) FILTER (NOT is_sound) AS unsound,
    count(*) FILTER (is_late) AS late,
    count(*) FILTER (total_number IS NULL) AS unparsed_totals
FROM ${cleaned_messages} JOIN deliveries USING (message_id)
GROUP BY ALL
