"""Exceptions raised by jobs."""


class MissingInputError(FileNotFoundError):
    """An input table, model, lookup or schema was not found at the configured path."""


class InvalidInputError(ValueError):
    """An input exists but is invalid, e.g. it has a missing column, a duplicate header or a missing class."""


class VerificationError(RuntimeError):
    """A payload violated at least one verification rule."""
