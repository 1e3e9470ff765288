"""Exceptions for user-actionable job failures."""


class InputError(ValueError):
    """Raised when an input is missing, incomplete or unsuitable for the requested operation."""
