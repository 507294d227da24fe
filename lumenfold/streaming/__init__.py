"""Structured Streaming jobs over the trip feed."""
