"""Data sources and sinks: tables, topics, indexes, folders and the node."""
