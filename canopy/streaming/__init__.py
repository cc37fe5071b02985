"""Structured Streaming: score rows as they arrive."""
