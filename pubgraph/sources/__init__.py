"""Sources and sinks: the raw record table, JSON Lines files, taxonomy pages and files."""
