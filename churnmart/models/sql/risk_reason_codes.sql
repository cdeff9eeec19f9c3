WITH subjects AS (SELECT *, customer_id AS subject FROM ${latest_snapshot}), contributions AS (
    SELECT
        *,
        (feature_points * count(*) OVER everyone - sum(feature_points) OVER everyone)
            / count(*) OVER everyone AS contribution
    FROM ${feature_points}
    WHERE model_version = (SELECT max(model_version) FROM scorecard_rules)
    WINDOW everyone AS (PARTITION BY feature)
)
SELECT
    subject AS customer_id,
    (row_number() OVER (PARTITION BY subject ORDER BY contribution DESC, feature))::INT AS reason_rank,
    feature, feature_points, contribution
FROM contributions
WHERE contribution > 0
QUALIFY reason_rank <= 3
