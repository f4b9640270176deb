"""Sources and sinks: source tables, landing-line parsers, Parquet table storage, JDBC."""
