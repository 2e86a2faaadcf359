"""Sources: parquet lake tables, catalog tables, JDBC tables, CSV files and raw CSV lines."""
