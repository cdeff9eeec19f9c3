-- The members of the four stored dimensions, each as a list of its values.
SELECT 'contract' AS dimension, contract_sk AS sk, [contract, paperless_billing] AS member FROM dim_contract
UNION ALL SELECT 'payment_method', payment_method_sk, [payment_method] FROM dim_payment_method
UNION ALL SELECT 'internet_service', internet_service_sk, [internet_service] FROM dim_internet_service
UNION ALL
SELECT 'service_bundle', service_bundle_sk, list_value(*COLUMNS(* EXCLUDE (service_bundle_sk)))
FROM dim_service_bundle
