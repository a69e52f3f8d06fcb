"""Errors that the caller can fix by changing the input or configuration."""


class TillguardError(Exception):
    """Base class for all errors explicitly raised by the library."""


class InputError(TillguardError):
    """An input is missing, or lacks the columns, types or values that a job requires."""


class ModelNotFoundError(TillguardError):
    """No complete model is stored at the given path."""


class TooFewRowsError(TillguardError):
    """A class has too few rows for the nearest-neighbour search used in class balancing."""


class SetupError(TillguardError):
    """The Spark session or storage is not configured as the job requires."""
