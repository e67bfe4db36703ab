"""Structured Streaming jobs that incrementally update stored tables from order files and change messages."""
