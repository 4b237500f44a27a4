"""Application exceptions that callers can handle separately from Spark errors."""


class LakeError(Exception):
    """Base class for job failures that the user can fix."""


class NoInputError(LakeError):
    """Raised when a job's required input is missing."""


class UnknownTableError(LakeError):
    """Raised when a table name does not match any Gold table."""


class ConcurrentWriteError(LakeError):
    """Raised when another writer committed to the same table first."""
