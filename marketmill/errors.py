"""Custom exceptions raised by the jobs."""


class MarketmillError(Exception):
    """Base class for all exceptions defined by this library."""


class SourceError(MarketmillError):
    """An input is missing, is unreadable or lacks a required column."""


class DataError(MarketmillError):
    """The data failed validation, so the job stopped without publishing it."""


class StoreError(MarketmillError):
    """Stored data does not match what was written, or may not be overwritten."""


class RunConflict(MarketmillError):
    """A run id was reused with different sources or settings."""
