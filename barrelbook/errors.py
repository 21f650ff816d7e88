"""Exceptions raised by jobs."""

from __future__ import annotations

from collections.abc import Sequence


class InputError(ValueError):
    """Raised when a job rejects its input."""


class MissingColumnsError(InputError):
    """Raised when a feed is missing required columns."""

    def __init__(self, source: str, missing: Sequence[str]) -> None:
        super().__init__(
            f"Required columns are absent from {source}: {', '.join(missing)}"
        )
        self.missing = tuple(missing)


class UnusableDeliveryError(InputError):
    """Raised in strict mode when a response or file is unusable."""


class ConstraintError(InputError):
    """Raised when rows would violate a table's constraints. Nothing is written to the table."""


class LoadStopped(RuntimeError):
    """Raised when a load is deliberately aborted before its last table is published."""


class UnbalancedLoadError(RuntimeError):
    """Raised when a merged table's row count increase differs from its number of new keys. It is not published."""
