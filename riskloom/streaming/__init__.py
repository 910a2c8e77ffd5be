"""Structured Streaming jobs over the application feed."""
