"""Structured Streaming jobs over landing folders of quote lines."""
