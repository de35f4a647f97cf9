"""Table schemas, readers, CSV and JDBC sources and sinks, and the versioned table store."""
