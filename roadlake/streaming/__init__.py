"""Structured Streaming jobs over the live accident topic."""
