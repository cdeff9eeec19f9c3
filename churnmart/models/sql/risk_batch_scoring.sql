SELECT as_of_date, customer_id, model_version, points, risk FROM ${scored_snapshots} WHERE is_current
