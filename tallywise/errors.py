"""Exceptions raised to fail a job that would otherwise produce incorrect results."""


class SchemaError(ValueError):
    """An input is missing a required column."""


class DataCheckError(ValueError):
    """A table failed a data quality check that downstream steps depend on."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge."""
