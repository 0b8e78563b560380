"""Structured Streaming helpers: running queries, keyed sinks, fan-out and
idempotent table merges."""
