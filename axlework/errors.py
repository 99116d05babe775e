"""Exceptions raised by jobs for expected failures."""


class DataError(ValueError):
    """The input data violates a constraint that the job requires."""


class MissingPathError(FileNotFoundError):
    """An input file or saved model does not exist at the given path."""
