"""Structured Streaming jobs over arriving contact rows."""
