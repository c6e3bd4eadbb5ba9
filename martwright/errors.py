"""Exceptions raised when data fails a job's validation checks."""

from __future__ import annotations

from collections.abc import Mapping


class CheckFailedError(RuntimeError):
    """A job's input or output failed validation. Retrying without changes may not help."""


class MissingKeysError(CheckFailedError):
    """`missing` sales have no matching row in at least one dimension. `by_dimension` holds the count per dimension."""

    def __init__(
        self, missing: int, total: int, by_dimension: Mapping[str, int]
    ) -> None:
        details = ", ".join(
            f"{name} {count}" for name, count in by_dimension.items() if count
        )
        super().__init__(f"{missing} of {total} sales lack a key ({details})")
        self.missing = missing
        self.by_dimension = by_dimension


class CountMismatchError(CheckFailedError):
    """A target's record count differs from the expected count."""


class ReconciliationError(CheckFailedError):
    """A report's sales count or revenue does not match the data mart."""


class UnfinishedWriteError(CheckFailedError):
    """An overwrite of related tables is still in progress or was interrupted."""
