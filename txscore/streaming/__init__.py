"""Structured Streaming jobs for transaction scoring, monitoring and online training."""
