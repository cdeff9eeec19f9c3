-- The stored members, followed by those of "incoming" that are new.
WITH stored AS ${stored_members}
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY fresh.sk)
        + (SELECT coalesce(max(sk), 0) FROM stored WHERE stored.dimension = fresh.dimension),
    member,
    true
FROM ${fresh_members} AS fresh ANTI JOIN stored USING (dimension, member)
