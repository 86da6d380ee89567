"""Structured Streaming jobs that update tables incrementally and apply each micro-batch exactly once."""
