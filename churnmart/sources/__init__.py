"""Sources and sinks: CSV deliveries, published Parquet tables, the catalog and JDBC."""
