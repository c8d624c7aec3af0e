"""Sources and sinks: layer tables, CSV exports and outputs, Parquet datasets, message topics."""
