-- Every message of the feed, cleaned. src_pos is its place in arrival order.
WITH raw AS (SELECT DISTINCT * FROM extract_feed)
SELECT
    *,
    row_number() OVER (ORDER BY received_at, message_id) AS src_pos,
    received_at::DATE - extract_date > 7 AS is_late
FROM ${cleaned_rows}
