"""Reading and writing roster tables: parquet folders, yearly CSV files, JDBC and the catalog."""
