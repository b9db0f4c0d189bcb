"""Streaming monitors replayed over the archive."""
