"""Incremental jobs over landing files as they arrive (Structured Streaming)."""
