"""Structured Streaming jobs over arriving trip files and load-log records."""
