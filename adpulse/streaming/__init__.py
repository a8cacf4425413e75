"""Structured Streaming jobs over the click topics."""
