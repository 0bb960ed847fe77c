"""Structured Streaming jobs over the CDC logs: purchase state, maintained GMV, validation counts."""
