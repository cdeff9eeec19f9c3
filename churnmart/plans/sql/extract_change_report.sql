WITH pairs AS (
    FROM (SELECT customer_id, wide AS before FROM ${wide_rows} AS wide)
    FULL JOIN (SELECT customer_id, cleaned AS after FROM ${loadable_extract}) USING (customer_id)
)
SELECT
    customer_id,
    CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', array_to_string(differing, ','), NULL) AS changed_columns
FROM ${differing_columns}
WHERE change_type <> 'changed' OR len(differing) > 0
