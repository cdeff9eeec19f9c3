WITH members AS (
    SELECT *, min(as_of_date) OVER (PARTITION BY customer_id) AS cohort_date
    FROM customer_features_snapshot
), cohorts AS (
    SELECT cohort_date, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY ALL
)
SELECT
    cohort_date, as_of_date, cohort_size,
    count(customer_id) AS present,
    count(customer_id) FILTER (churn IS DISTINCT FROM 1) AS retained,
    retained / cohort_size AS retention_rate
FROM cohorts
JOIN ${stored_dates} ON as_of_date >= cohort_date
LEFT JOIN members USING (cohort_date, as_of_date)
GROUP BY cohort_date, as_of_date, cohort_size
