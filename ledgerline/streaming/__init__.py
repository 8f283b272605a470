"""Structured Streaming jobs over the channel request feed."""
