"""Data I/O: input tables, the message log, sinks and scratch storage."""
