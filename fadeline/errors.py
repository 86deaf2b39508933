"""Exceptions with actionable messages for whoever runs the job."""

from collections.abc import Iterable


class FadelineError(Exception):
    """Base class for all errors raised explicitly by this library."""


class MissingInputError(FadelineError):
    """A required table, file, model or upstream stage output does not exist."""


class BadInputError(FadelineError):
    """An input or parameter is present but invalid."""


class MissingColumnsError(BadInputError):
    """An input lacks required columns."""

    def __init__(self, source: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"{source} lacks required columns: {', '.join(self.columns)}")


class InsufficientRowsError(BadInputError):
    """There are too few rows to fit or tune a model."""


class ConvergenceError(FadelineError):
    """An iterative fit reached its iteration limit without converging."""
