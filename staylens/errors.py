"""Exceptions for errors that the user can fix."""


class StaylensError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class MissingInputError(StaylensError, FileNotFoundError):
    """An input table was not found."""


class MissingColumnsError(StaylensError, ValueError):
    """An input table is missing columns required by the job."""


class MalformedInputError(StaylensError, ValueError):
    """An input file does not match the schema declared in its header."""


class OutputExistsError(StaylensError, FileExistsError):
    """The output directory already exists; results are never overwritten."""


class InvalidArgumentError(StaylensError, ValueError):
    """A parameter or session setting is invalid."""


class UnknownListingError(InvalidArgumentError):
    """The requested listing id was not found in the listings table."""
