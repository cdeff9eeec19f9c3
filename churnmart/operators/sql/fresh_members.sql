-- The members of "incoming", keyed from 1 in order of first appearance.
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY min(src_pos)) AS sk,
    member,
    count(*) AS customers
FROM ${row_members}
GROUP BY dimension, member
