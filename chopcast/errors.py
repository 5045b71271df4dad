"""Exceptions raised when a job's input or configuration cannot produce a meaningful result."""


class ChopcastError(Exception):
    """Base class for all exceptions defined by this library."""


class MissingInputError(ChopcastError):
    """A required directory, table, report or model is missing or incomplete."""


class InvalidInputError(ChopcastError):
    """An input exists but lacks required columns, rows or values."""


class ConfigurationError(ChopcastError):
    """The Spark session is missing a required configuration setting."""
