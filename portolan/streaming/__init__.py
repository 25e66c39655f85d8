"""Structured Streaming jobs over landed arrival files."""
