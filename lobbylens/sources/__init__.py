"""Table sources and sinks: declared raw schemas, the versioned table store, files, JDBC and feeds."""
