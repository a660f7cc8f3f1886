"""Exceptions that callers may want to handle separately from invalid arguments."""


class ConvergenceError(RuntimeError):
    """Raised when a fit stalls before converging. No partial result is returned or saved."""
