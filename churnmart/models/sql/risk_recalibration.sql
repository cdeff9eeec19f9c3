-- The monotone least-squares fit at a point is the greatest, over spans that start at or before it,
-- of the least mean of the spans with that start that end at or after it.
WITH steps AS (
    SELECT
        points,
        count(*) AS labelled,
        sum(churn) AS churned,
        sum(labelled) OVER (ORDER BY points) AS labelled_so_far,
        sum(churned) OVER (ORDER BY points) AS churned_so_far
    FROM ${scored_snapshots}
    WHERE is_current AND churn IN (0, 1)
    GROUP BY points
), spans AS (
    SELECT
        high.points,
        min(
            (high.churned_so_far - low.churned_so_far + low.churned)
            / (high.labelled_so_far - low.labelled_so_far + low.labelled)
        ) OVER (PARTITION BY low.points ORDER BY high.points DESC) AS least_mean
    FROM steps AS low JOIN steps AS high ON low.points <= high.points
)
SELECT points, labelled, churned / labelled AS observed_rate, max(least_mean) AS calibrated_risk
FROM steps JOIN spans USING (points)
GROUP BY ALL
