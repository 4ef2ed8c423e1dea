"""Structured Streaming versions of the delivery loaders, with checkpoints and idempotent sinks."""
