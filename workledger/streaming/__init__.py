"""Structured Streaming versions of the assignment-log and export jobs."""
