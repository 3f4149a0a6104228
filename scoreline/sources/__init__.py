"""Sources and sinks: landed documents (bronze objects), feed fetching,
stored tables with versioned publication, and JDBC publishing."""
