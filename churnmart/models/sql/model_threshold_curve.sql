SELECT DISTINCT
    model_version,
    points AS cutoff,
    count(*) OVER from_the_top AS flagged,
    (sum(churn) OVER from_the_top)::BIGINT AS caught,
    caught / flagged AS hit_rate,
    caught / nullif(sum(churn) OVER (PARTITION BY model_version), 0) AS recall,
    hit_rate / nullif(avg(churn) OVER (PARTITION BY model_version), 0) AS lift
FROM ${scored_snapshots}
WHERE churn IN (0, 1)
WINDOW from_the_top AS (PARTITION BY model_version ORDER BY points DESC)
