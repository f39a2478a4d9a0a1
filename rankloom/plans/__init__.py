"""Distributed execution utilities: partitioning of large groups, skew-safe joins and shared scratch storage."""
