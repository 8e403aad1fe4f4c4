"""Structured Streaming jobs over the case table."""
