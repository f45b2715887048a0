"""Structured Streaming jobs over the order and feedback feeds."""
