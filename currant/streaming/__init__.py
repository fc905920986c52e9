"""Structured Streaming jobs over the landed intake."""
