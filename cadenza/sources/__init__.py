"""Reading and writing the service's tables: Parquet folders and JDBC."""
