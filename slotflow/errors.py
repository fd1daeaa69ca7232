"""Exceptions raised for expected job failures."""


class SlotflowError(Exception):
    """Base class for errors caused by input data or stored tables."""


class MissingTableError(SlotflowError):
    """Raised when a job requires a table that has not been built."""


class SchemaChangeError(SlotflowError):
    """Raised when a write would change a table's schema or layout."""


class CheckFailedError(SlotflowError):
    """Raised when rows or tables fail a check that the caller asked to enforce."""
