"""Reports on churn, revenue and features, read from the warehouse and the feature store."""
