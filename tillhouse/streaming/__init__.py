"""Streaming jobs that update tables incrementally, with exactly-once semantics and no cutoff for late data."""
