"""Result sinks: JDBC append, snapshot tables with merges, partitioned exports."""
