SELECT
    contract, payment_method, internet_service,
    count(*) AS customers,
    count(*) FILTER (churn IN (0, 1)) AS labelled,
    count(*) FILTER (churn = 1) AS churned,
    churned / nullif(labelled, 0) AS churn_rate,
    coalesce(sum(monthly_charges) FILTER (isfinite(monthly_charges)), 0) AS monthly_revenue,
    coalesce(sum(monthly_charges) FILTER (isfinite(monthly_charges) AND churn = 1), 0) AS lost_revenue
FROM ${wide_rows}
GROUP BY CUBE (contract, payment_method, internet_service)
HAVING count(*) > 0
