"""Structured Streaming loaders: batches are applied as their records arrive."""
