"""Sources and sinks: Parquet table folders, comma-separated files and the table store."""
