"""Structured Streaming jobs over arriving tracker messages."""
