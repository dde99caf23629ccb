"""Jobs and ready-to-run queries that chain operators and write snapshots."""
