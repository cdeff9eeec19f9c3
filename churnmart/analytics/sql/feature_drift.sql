WITH dates AS ${stored_dates}, counts AS (
    SELECT
        dates.as_of_date,
        feature,
        count(*) FILTER (binned.as_of_date = dates.as_of_date) + 0.5::DOUBLE AS later,
        count(*) FILTER (binned.as_of_date < dates.as_of_date) + 0.5::DOUBLE AS earliest
    FROM dates JOIN ${feature_bins} AS binned
        ON binned.as_of_date IN (dates.as_of_date, (SELECT min(as_of_date) FROM dates))
    WHERE date_before IS NOT NULL
    GROUP BY dates.as_of_date, feature, bin
), shares AS (
    SELECT as_of_date, feature, later / sum(later) OVER bins AS p, earliest / sum(earliest) OVER bins AS q
    FROM counts
    WINDOW bins AS (PARTITION BY as_of_date, feature)
)
SELECT as_of_date, feature, count(*) AS bins, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
