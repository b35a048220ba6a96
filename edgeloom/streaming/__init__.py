"""Incrementally update a stored graph and its metrics with Structured Streaming."""
