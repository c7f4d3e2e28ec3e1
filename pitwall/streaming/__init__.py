"""Structured Streaming jobs over arriving racing files."""
