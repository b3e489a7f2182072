"""Structured Streaming jobs for continuous loading and merging."""
