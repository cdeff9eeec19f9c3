WITH incoming AS ${cleaned_extract}, members AS ${stored_members}, keyed AS (
    SELECT
        src_pos,
        customer_id,
        COLUMNS('_sk$'),
        (4 - list_count([contract_sk, payment_method_sk, internet_service_sk, service_bundle_sk]))::INT
            AS unmapped_keys
    FROM ${keyed_rows}
)
SELECT *, count(*) OVER () AS unmapped_rows FROM keyed WHERE unmapped_keys > 0
