"""Sources and sinks: the message log, offset snapshots, catalog and JDBC tables."""
