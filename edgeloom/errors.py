"""Custom exceptions raised by the library."""


class ConfigError(ValueError):
    """A setting or argument is missing, unknown or out of range. Nothing has been written."""


class OffsetError(ValueError):
    """The saved offsets of a paginated import do not match its source."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. The failed write made no visible changes and can be retried."""
