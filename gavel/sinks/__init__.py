"""Where results go: laid-out Parquet tables, the versioned keyed table and JDBC."""
