WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_version, as_of_date ORDER BY points)
            + (count(*) OVER (PARTITION BY model_version, as_of_date, points) - 1) / 2 AS mid_rank
    FROM ${scored_snapshots}
    WHERE churn IN (0, 1)
)
SELECT
    model_version,
    as_of_date,
    count(*) AS labelled,
    count(*) FILTER (churn = 1) AS churned,
    (sum(churn * mid_rank) - churned * (churned + 1) / 2) / nullif(churned * (labelled - churned), 0)
        AS auc,
    avg(risk) AS mean_risk,
    avg((risk - churn) ** 2) AS brier,
    avg(-ln(greatest(if(churn = 1, risk, 1 - risk), 1e-15))) AS log_loss
FROM ranked
GROUP BY model_version, as_of_date
