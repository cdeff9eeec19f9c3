WITH incoming AS ${loadable_records}, members AS ${fresh_members}
SELECT customer_id, COLUMNS('_sk$'), tenure, monthly_charges, total_charges, churn::SMALLINT AS churn
FROM ${keyed_rows}
