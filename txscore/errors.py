"""Exceptions raised when a job's input is invalid."""

from __future__ import annotations

from collections.abc import Iterable


class InputError(ValueError):
    """A job's input data or settings are invalid."""


class MissingColumnsError(InputError):
    """A table or file is missing required columns."""

    def __init__(self, source_name: str, missing: Iterable[str]):
        self.missing = tuple(missing)
        super().__init__(
            f"{source_name} lacks needed columns: {', '.join(self.missing)}"
        )
