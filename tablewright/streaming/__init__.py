"""Structured Streaming jobs and their exactly-once batch sinks."""
