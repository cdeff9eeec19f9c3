WITH numbers AS (
    FROM (
        SELECT as_of_date, customer_id, COLUMNS('churn|charges|senior_citizen|tenure')::DOUBLE
        FROM ${finite_snapshots}
    ) UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(* EXCLUDE (as_of_date, customer_id))))
), paired AS (
    SELECT
        as_of_date,
        a.name AS column_a,
        b.name AS column_b,
        if(b.number IS NULL, NULL, a.number) AS x,
        if(a.number IS NULL, NULL, b.number) AS y
    FROM numbers AS a JOIN numbers AS b USING (as_of_date, customer_id)
    WHERE a.name < b.name
)
SELECT
    as_of_date, column_a, column_b,
    count(x) AS pairs,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM paired
GROUP BY ALL
