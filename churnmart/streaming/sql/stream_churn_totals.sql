SELECT
    extract_date,
    contract,
    count(*) AS customers,
    count(*) FILTER (churn = 1) AS churned,
    avg(churn) AS churn_rate,
    coalesce(sum(monthly_charges) FILTER (isfinite(monthly_charges)), 0) AS monthly_revenue
FROM ${standing_messages}
GROUP BY ALL
