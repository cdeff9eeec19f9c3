WITH priced AS (FROM fact_customer_churn WHERE isfinite(monthly_charges)), peer_groups AS (
    SELECT
        internet_service_sk,
        service_bundle_sk,
        count(*) AS peers,
        list_sort(list(monthly_charges))[ceil(peers / 4)::BIGINT] AS q1,
        list_sort(list(monthly_charges))[ceil(3 * peers / 4)::BIGINT] AS q3
    FROM priced
    GROUP BY internet_service_sk, service_bundle_sk
)
SELECT
    customer_id, internet_service_sk, service_bundle_sk, monthly_charges, peers, q1, q3,
    if(monthly_charges < q1, 'low', 'high') AS side
FROM priced JOIN peer_groups USING (internet_service_sk, service_bundle_sk)
WHERE peers >= 8 AND greatest(q1 - monthly_charges, monthly_charges - q3) > 1.5 * (q3 - q1) + 0.001
