"""Sources and sinks: the event log (Parquet or CSV), topic folders, the stats table."""
