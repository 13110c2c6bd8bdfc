"""Structured Streaming jobs over the post log: scoring, live feeds, running counts and weekly volume."""
