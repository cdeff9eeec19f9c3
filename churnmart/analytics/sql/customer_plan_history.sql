WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY as_of_date) - row_number() OVER (
            PARTITION BY customer_id, contract, paperless_billing, payment_method, internet_service
            ORDER BY as_of_date
        ) AS island
    FROM customer_features_snapshot
), versions AS (
    SELECT
        customer_id, contract, paperless_billing, payment_method, internet_service, island,
        min(as_of_date) AS valid_from,
        count(*) AS snapshots
    FROM islands
    GROUP BY ALL
)
SELECT
    customer_id,
    (row_number() OVER history)::INT AS version_no,
    valid_from,
    lead(valid_from) OVER history AS valid_to,
    contract, paperless_billing, payment_method, internet_service, snapshots
FROM versions
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
