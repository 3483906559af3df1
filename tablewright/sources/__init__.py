"""Feed readers with declared schemas, and parallel JDBC reads and writes."""
