"""Structured Streaming jobs whose results do not depend on where a stream was stopped."""
