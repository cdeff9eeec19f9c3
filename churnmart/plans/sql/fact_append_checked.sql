SELECT *, false AS appended FROM fact_customer_churn
UNION ALL
SELECT * EXCLUDE (staging_id), true
FROM fact_staging
WHERE customer_id IN (SELECT customer_id FROM dim_customer)
    AND customer_id NOT IN (SELECT customer_id FROM fact_customer_churn)
    AND contract_sk IN (SELECT contract_sk FROM dim_contract)
    AND payment_method_sk IN (SELECT payment_method_sk FROM dim_payment_method)
    AND internet_service_sk IN (SELECT internet_service_sk FROM dim_internet_service)
    AND service_bundle_sk IN (SELECT service_bundle_sk FROM dim_service_bundle)
    AND coalesce(churn, 0) IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY staging_id) = 1
