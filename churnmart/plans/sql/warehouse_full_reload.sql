WITH incoming AS ${loadable_extract}
SELECT
    dimension, fresh.sk, array_to_string(member, '|') AS member_text, stored.sk AS previous_sk, customers
FROM ${fresh_members} AS fresh LEFT JOIN ${stored_members} AS stored USING (dimension, member)
