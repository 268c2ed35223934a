"""Structured Streaming jobs that keep indexes, counts and tables current."""
