"""Structured Streaming jobs over landing transaction files."""
