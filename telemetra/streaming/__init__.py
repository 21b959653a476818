"""Structured Streaming jobs over landing files and the reading archive."""
