"""Structured Streaming jobs that incrementally update scores, summaries and the model."""
