"""Sources and sinks: Parquet tables, raw CSV text lines, incremental loads."""
