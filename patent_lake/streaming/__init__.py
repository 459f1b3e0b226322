"""Structured Streaming jobs: the continuous cursor and the image download stream."""
