"""Structured Streaming runners and the end-to-end jobs."""
