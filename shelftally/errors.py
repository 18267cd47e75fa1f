"""Exceptions raised by the library itself, as opposed to Spark errors."""


class RequestError(ValueError):
    """A request references an unknown name or combines incompatible arguments."""


class DataCheckError(Exception):
    """A data quality check failed, and the job aborted before bad data could propagate."""


class DuplicateKeyError(DataCheckError):
    """A lookup or dimension has duplicate keys, so joining to it would inflate stock totals."""


class ReconciliationError(DataCheckError):
    """Stock was lost or double-counted between a source and its derived tables."""


class LayoutError(DataCheckError):
    """A file is missing a required column header."""


class ConvergenceError(DataCheckError):
    """A model fit did not converge within its iteration limit, so its result is unreliable."""
