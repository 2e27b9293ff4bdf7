"""Structured Streaming jobs that incrementally update totals and account state."""
