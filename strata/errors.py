"""Exceptions raised when a job aborts instead of modifying a table."""


class StoreError(Exception):
    """Base class for all errors raised by this library."""


class BadNumberError(StoreError):
    """A `pos` or `qual` value cannot be cast to its numeric type."""


class RefusedFileError(StoreError):
    """A file or batch failed validation, so none of its rows were loaded."""


class ConcurrentWriteError(StoreError):
    """Another writer changed the table after this one had read it."""
