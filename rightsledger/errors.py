"""Exceptions for failures that the person running a job can act on."""


class LedgerError(Exception):
    """Base class for this package's exceptions."""


class NoExportError(LedgerError):
    """A required export is missing or empty."""


class UnreadableInputError(LedgerError):
    """A required file or table is missing or corrupt."""


class ColumnError(LedgerError, ValueError):
    """A required column is missing, or two headers normalize to the same column name."""


class OutputExistsError(LedgerError):
    """The output already exists and the caller didn't ask to overwrite it."""


class BackupError(LedgerError):
    """An earlier version of a table is no longer intact, so the table must not be modified."""


class ConcurrentWriteError(LedgerError):
    """Another process wrote to the same table concurrently."""
