"""Structured Streaming jobs that incrementally update versioned tables."""
