"""Exceptions raised when a job's input or result is invalid."""


class SchemaError(ValueError):
    """A declared column is missing from the input or has the wrong type."""


class ValidationError(RuntimeError):
    """A result failed a consistency check and must not be relied on."""


class ConvergenceError(RuntimeError):
    """An iterative fit reached its iteration limit without converging."""
