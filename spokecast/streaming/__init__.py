"""Structured Streaming jobs that incrementally update stored tables to match the batch results."""
