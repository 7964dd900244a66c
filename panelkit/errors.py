"""Custom exceptions raised by jobs."""


class DataCheckError(ValueError):
    """Raised when data fails a validation check that downstream steps rely on."""
