"""Structured Streaming jobs over arriving release files."""
