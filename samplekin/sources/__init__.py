"""Data sources and sinks: input tables and the storage directories that jobs maintain."""
