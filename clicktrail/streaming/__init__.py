"""Structured Streaming jobs that keep results current as logs arrive."""
