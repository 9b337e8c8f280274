"""Structured Streaming jobs. Each `start_` function takes streams and tables and returns the running query."""
