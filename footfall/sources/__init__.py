"""Data sources and sinks: input tables, log files and stored tables."""
