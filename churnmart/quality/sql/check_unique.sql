WITH incoming AS ${cleaned_messages}, checked AS (
    FROM ${stored_members}
    UNION ALL BY NAME
    SELECT DISTINCT extract_date, dimension, member
    FROM ${row_members}
    WHERE list_count(member) = len(member)
)
SELECT
    dimension, array_to_string(member, '|') AS member_text, count(*) AS occurrences, min(sk) AS stored_sk
FROM checked
GROUP BY dimension, member
HAVING count(*) > 1
