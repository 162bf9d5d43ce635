"""Sources and sinks: inputs with explicit schemas, committed tables, scratch space, CSV and JDBC."""
