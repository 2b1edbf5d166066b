"""Structured Streaming jobs over landed search pages."""
