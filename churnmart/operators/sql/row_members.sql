-- Four rows for each row of a table called "incoming": its member of every dimension.
SELECT
    *,
    unnest(['contract', 'payment_method', 'internet_service', 'service_bundle']) AS dimension,
    unnest([
        [contract, paperless_billing],
        [payment_method],
        [internet_service],
        [
            phone_service, multiple_lines, online_security, online_backup, device_protection,
            tech_support, streaming_tv, streaming_movies
        ]
    ]) AS member
FROM incoming
