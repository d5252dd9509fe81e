"""Structured Streaming jobs over delivered export files."""
