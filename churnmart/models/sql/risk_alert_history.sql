WITH scores AS (
    SELECT customer_id, as_of_date, churn, risk FROM ${scored_snapshots} WHERE is_current
), high AS (
    -- Every row that could open an alert, with the row that would close it.
    SELECT
        *,
        (
            SELECT min(later.as_of_date) FROM scores AS later
            WHERE later.customer_id = scores.customer_id AND later.as_of_date > scores.as_of_date
                AND (later.churn = 1 OR later.risk < 0.05)
        ) AS closed_on
    FROM scores
    WHERE risk >= 0.1 AND churn IS DISTINCT FROM 1
)
SELECT
    high.customer_id,
    min(high.as_of_date) AS opened_on,
    closed_on,
    CASE WHEN closed_on IS NULL THEN 'open' WHEN closing.churn = 1 THEN 'churned' ELSE 'cleared' END AS outcome,
    (closed_on - min(high.as_of_date))::INT AS days_open,
    arg_min(high.risk, high.as_of_date) AS opening_risk,
    max(high.risk) AS peak_risk
FROM high LEFT JOIN scores AS closing
    ON closing.customer_id = high.customer_id AND closing.as_of_date = closed_on
GROUP BY high.customer_id, closed_on, closing.churn
