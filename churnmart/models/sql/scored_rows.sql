-- Every row of "subjects" with its points and risk under every model version.
WITH totals AS (
    SELECT subject, model_version, sum(feature_points)::BIGINT AS points FROM ${feature_points} GROUP BY ALL
)
SELECT
    *,
    1 / (1 + exp(-points / 100)) AS risk,
    model_version = (SELECT max(model_version) FROM scorecard_rules) AS is_current
FROM subjects JOIN totals USING (subject)
