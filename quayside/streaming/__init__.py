"""Structured Streaming: mirrors and incrementally maintained results."""
