WITH pairs AS (
    FROM (SELECT customer_id, latest AS before FROM ${latest_snapshot} AS latest)
    FULL JOIN (SELECT customer_id, wide AS after FROM ${wide_rows} AS wide) USING (customer_id)
), changes AS (
    SELECT
        CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        unnest(if(change_type = 'changed', differing, [NULL])) AS column_name
    FROM ${differing_columns}
)
SELECT change_type, column_name, count(*) AS customers FROM changes GROUP BY ALL
