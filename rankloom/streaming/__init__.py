"""Structured Streaming jobs that incrementally update medians, correlations and noisy copies of readings."""
