"""Output sinks: human-readable report files and stored tables that jobs update."""
