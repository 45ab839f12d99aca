"""Data sources and sinks: stored tables, output directories, message broker, database and cache."""
