"""Structured Streaming jobs over the raw landing tables."""
