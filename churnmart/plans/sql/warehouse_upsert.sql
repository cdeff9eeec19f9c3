WITH incoming AS ${loadable_extract}, members AS ${extended_members}
SELECT
    customer_id, COLUMNS('_sk$'), tenure, monthly_charges, total_charges, churn::SMALLINT AS churn,
    if(customer_id IN (SELECT customer_id FROM fact_customer_churn), 'replaced', 'inserted')
        AS merge_action
FROM ${keyed_rows}
UNION ALL
SELECT *, 'kept' FROM fact_customer_churn ANTI JOIN incoming USING (customer_id)
