"""Structured Streaming jobs over arriving request and transaction files."""
