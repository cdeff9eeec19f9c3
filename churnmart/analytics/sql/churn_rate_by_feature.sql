SELECT
    as_of_date,
    feature,
    bin AS feature_value,
    count(*) AS customers,
    count(*) FILTER (churn = 1) AS churned,
    churned / customers AS churn_rate,
    churn_rate / nullif(sum(churned) OVER everyone / sum(customers) OVER everyone, 0) AS lift
FROM ${feature_bins}
WHERE churn IN (0, 1) AND feature NOT IN ('tenure', 'monthly_charges', 'total_charges')
GROUP BY as_of_date, feature, bin
WINDOW everyone AS (PARTITION BY as_of_date, feature)
