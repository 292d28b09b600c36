"""Structured Streaming runners and incrementally maintained views over the message topics."""
