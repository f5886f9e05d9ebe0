"""Structured Streaming jobs that incrementally update tables from new result and review files."""
