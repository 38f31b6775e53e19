"""Structured Streaming jobs over the live ball feed."""
