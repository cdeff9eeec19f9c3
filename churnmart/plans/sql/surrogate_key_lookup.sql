WITH incoming AS ${cleaned_messages}, members AS ${stored_members}
SELECT message_id, customer_id, COLUMNS('_sk$') FROM ${keyed_rows}
