"""Sources and sinks: Parquet tables, the raw and refined layers, the catalog."""
