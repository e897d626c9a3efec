"""Structured Streaming jobs over landing folders of line rows."""
