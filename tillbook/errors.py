"""Exception types by cause, so a scheduler can distinguish bad input from database failures."""


class TillbookError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConfigurationError(TillbookError):
    """The session configuration or arguments are invalid for the requested job."""


class InputError(TillbookError):
    """An input cannot be loaded. Raised before any stored table is changed."""


class MissingInputError(InputError):
    """An expected file or table does not exist."""


class UnassignedInputError(InputError):
    """A delivered file's name does not match any known input."""


class EmptyInputError(InputError):
    """A file exists but has no header or data."""


class UnreadableInputError(InputError):
    """A file exists but cannot be opened or is not in the specified format."""


class MissingColumnError(InputError):
    """An input lacks a required column."""


class MalformedRecordError(InputError):
    """A CSV record has an unclosed quote or more fields than its header."""


class BadNumberError(InputError):
    """A numeric column contains a non-numeric or out-of-range value."""


class UnreadableDateError(InputError):
    """A sale date is not a valid date in yyyy-MM-dd format."""


class IncompleteTableError(InputError):
    """A table was partially written by an interrupted job, which must be rerun."""


class ConsistencyError(TillbookError):
    """A job's output failed a consistency check and was not published."""


class DatabaseError(TillbookError):
    """A database connection, read or write failed."""
