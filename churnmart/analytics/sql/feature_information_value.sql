WITH counts AS (
    SELECT feature, sum(churn) + 0.5::DOUBLE AS churners, sum(1 - churn) + 0.5::DOUBLE AS stayers
    FROM ${feature_bins}
    WHERE churn IN (0, 1)
    GROUP BY feature, bin
), shares AS (
    SELECT
        feature,
        churners / sum(churners) OVER (PARTITION BY feature) AS p,
        stayers / sum(stayers) OVER (PARTITION BY feature) AS q
    FROM counts
)
SELECT feature, count(*) AS bins, sum((p - q) * ln(p / q)) AS information_value FROM shares GROUP BY ALL
