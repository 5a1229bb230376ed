"""Exceptions that callers are expected to handle."""


class AccordantError(Exception):
    """Base class for input and configuration errors, as opposed to Spark failures."""


class ConfigError(AccordantError, ValueError):
    """A setting is unknown or has an invalid value."""


class UnreadableInputError(AccordantError):
    """An input is missing or contains no usable rows."""


class DuplicateKeyError(AccordantError):
    """Multiple rows share a key that must be unique."""


class NothingStored(AccordantError, LookupError):
    """The requested table or dataset has not been saved."""
