"""Data sources and sinks: tables, feeds, folders and databases."""
