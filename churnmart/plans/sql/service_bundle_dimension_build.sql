SELECT row_number() OVER (ORDER BY first_seen) AS service_bundle_sk, * EXCLUDE (first_seen)
FROM (
    SELECT
        phone_service, multiple_lines, online_security, online_backup, device_protection,
        tech_support, streaming_tv, streaming_movies,
        count(*) AS messages,
        min(src_pos) AS first_seen
    FROM ${cleaned_messages}
    GROUP BY ALL
)
