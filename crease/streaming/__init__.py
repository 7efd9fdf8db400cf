"""Structured Streaming jobs and their foreachBatch writers."""
