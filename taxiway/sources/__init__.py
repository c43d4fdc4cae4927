"""Data sources and sinks: files, databases, the date-partitioned data lake and its catalog."""
