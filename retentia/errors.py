"""Exceptions for errors that callers can handle."""


class RetentiaError(Exception):
    """Base class for all exceptions explicitly raised by this library."""


class SourceError(RetentiaError):
    """Raised when a table, column or query parameter is missing."""


class ModelError(RetentiaError):
    """Raised when a model or dictionary is missing or incompatible with the input data."""


class SettingsError(RetentiaError, ValueError):
    """Raised when a setting is unknown or out of range."""
