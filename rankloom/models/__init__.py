"""Outlier-robust models based on medians and ranks."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit fails to converge to the required tolerance."""
