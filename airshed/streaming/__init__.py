"""Structured Streaming jobs that incrementally update tables from the input feeds."""
