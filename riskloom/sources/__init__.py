"""Sources and sinks: Parquet tables, CSV input files, persisted stages and keyed stores."""
