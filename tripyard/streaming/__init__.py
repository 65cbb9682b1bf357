"""Structured Streaming jobs: the landing load and running counters over arriving files."""
