"""Structured Streaming jobs over the live bar feed."""
