"""Writers: stored tables, CSV folders, snapshots and JDBC databases."""
