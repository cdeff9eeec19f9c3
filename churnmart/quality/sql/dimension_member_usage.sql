WITH held AS (
    UNPIVOT (SELECT COLUMNS('(.*)_sk$') AS '\1' FROM fact_customer_churn)
    ON COLUMNS(*) INTO NAME dimension VALUE sk
)
SELECT dimension, sk, array_to_string(member, '|') AS member_text, count(held.sk) AS customers
FROM ${stored_members} LEFT JOIN held USING (dimension, sk)
GROUP BY ALL
